-- Mean and spread of the daily error rates.
WITH days AS (
    SELECT model, avg(((score > cutoff)::INT <> label)::INT)
        FILTER (label IN (0, 1) AND isfinite(score) AND isfinite(cutoff)) AS risk
    FROM (SELECT DISTINCT * FROM score_log)
    GROUP BY model, scored_at::DATE
)
SELECT model, count(*) AS n_runs, count(*) - count(risk) AS n_failed, avg(risk) AS mean_risk,
    stddev_pop(risk) AS std_risk
FROM days
GROUP BY model
