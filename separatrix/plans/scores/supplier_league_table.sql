-- Each week's models by error rate.
WITH events AS (
    SELECT DISTINCT *, (score > cutoff)::INT AS prediction,
        date_trunc('week', scored_at)::DATE AS week_start
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(score) AND isfinite(cutoff)
)
SELECT week_start, model, count(*) AS n_rows,
    avg((label <> prediction)::INT) AS risk
FROM events
GROUP BY week_start, model
ORDER BY week_start, risk, model
