-- Accuracy per model and week.
WITH events AS (
    SELECT DISTINCT *, (score > cutoff)::INT AS prediction,
        date_trunc('week', scored_at)::DATE AS week_start
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(score) AND isfinite(cutoff)
)
SELECT model, week_start, count(*) AS n_rows,
    avg((label = prediction)::INT) AS accuracy
FROM events
GROUP BY model, week_start
