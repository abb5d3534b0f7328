-- Observed, equal and stated priors of both classes of each scenario.
WITH counts AS (
    SELECT scenario_id, count(*) AS total,
        [count(*) FILTER (label = 0), count(*) FILTER (label = 1)] AS sizes
    FROM observations
    WHERE label IN (0, 1) AND scenario_id IS NOT NULL
    GROUP BY scenario_id
), classes AS (
    SELECT scenario_id, total, unnest([0, 1]) AS label, unnest(sizes) AS n_rows FROM counts
)
SELECT scenario_id, label, n_rows, n_rows / total AS empirical_prior, 5e-1 AS equal_prior,
    if(prior0 > 0 AND prior0 < 1, if(label = 0, prior0, 1 - prior0), NULL) AS supplied_prior
FROM classes LEFT JOIN scenarios USING (scenario_id)
