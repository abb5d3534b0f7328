-- Error rate per model and day.
WITH events AS (
    SELECT DISTINCT *, (score > cutoff)::INT AS prediction, scored_at::DATE AS event_date
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(score) AND isfinite(cutoff)
)
SELECT model, event_date, count(*) AS n_rows,
    avg((label <> prediction)::INT) AS risk
FROM events
GROUP BY model, event_date
