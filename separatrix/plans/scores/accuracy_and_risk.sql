-- Confusion counts and accuracy at each model's own cutoff.
WITH events AS (
    SELECT DISTINCT *, (score > cutoff)::INT AS prediction
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(score) AND isfinite(cutoff)
)
SELECT model,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    avg((label = prediction)::INT) AS accuracy,
    avg((label <> prediction)::INT) AS risk,
    list_avg([avg(1 - prediction) FILTER (label = 0), avg(prediction) FILTER (label = 1)])
        AS balanced_accuracy
FROM events
GROUP BY model
