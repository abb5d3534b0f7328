-- The optimal rule for the stated classes.
WITH valid AS (
    SELECT *, cov0[1] * cov0[4] - cov0[2] ^ 2 AS det0, cov1[1] * cov1[4] - cov1[2] ^ 2 AS det1
    FROM scenarios
    WHERE prior0 > 0 AND prior0 < 1
        AND [len(mean0), len(mean1), len(cov0), len(cov1)] = [2, 2, 4, 4]
        AND len([v FOR v IN mean0 || mean1 || cov0 || cov1 IF isfinite(v)]) = 12
        AND cov0[2] = cov0[3] AND cov0[1] > 0 AND det0 > 0
        AND cov1[2] = cov1[3] AND cov1[1] > 0 AND det1 > 0
), densities AS (
    SELECT obs_id, scenario_id, prior0,
        x1 - mean0[1] AS a0, x2 - mean0[2] AS b0,
        (cov0[4] * a0 * a0 - 2 * cov0[2] * a0 * b0 + cov0[1] * b0 * b0) / det0 AS q0,
        -ln(2 * pi()) - ln(det0) / 2 - q0 / 2 AS log_density0,
        x1 - mean1[1] AS a1, x2 - mean1[2] AS b1,
        (cov1[4] * a1 * a1 - 2 * cov1[2] * a1 * b1 + cov1[1] * b1 * b1) / det1 AS q1,
        -ln(2 * pi()) - ln(det1) / 2 - q1 / 2 AS log_density1
    FROM observations JOIN valid USING (scenario_id)
    WHERE isfinite(x1) AND isfinite(x2)
)
SELECT obs_id, scenario_id, ln((1 - prior0) / prior0) + (log_density1 - log_density0) AS log_odds,
    (log_odds > 0)::INT AS prediction
FROM densities
