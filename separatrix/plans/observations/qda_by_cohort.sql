-- Each cohort's unshrunk quadratic discriminant, applied to its unlabelled rows.
WITH finite AS (
    FROM observations WHERE isfinite(x1) AND isfinite(x2)
), classes AS (
    SELECT cohort_id, label, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2,
        covar_samp(x1, x1) AS s11, covar_samp(x1, x2) AS s12, covar_samp(x2, x2) AS s22
    FROM finite
    WHERE label IN (0, 1)
    GROUP BY ALL
), regular AS (
    SELECT *, s11 * s22 - s12 ^ 2 AS det FROM classes WHERE det > 1e-9 * s11 * s22
), terms AS (
    SELECT obs_id, cohort_id, x1 - m1 AS a, x2 - m2 AS b,
        (s22 * a * a - 2 * s12 * a * b + s11 * b * b) / det AS q,
        (2 * regular.label - 1) * (ln(n) - ln(det) / 2 - q / 2) AS term
    FROM finite LEFT JOIN regular USING (cohort_id)
    WHERE finite.label IS NULL
)
SELECT obs_id, cohort_id, if(count(term) = 2, sum(term), NULL) AS log_odds,
    (log_odds > 0)::INT AS prediction
FROM terms
GROUP BY obs_id, cohort_id
