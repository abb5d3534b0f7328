-- Daily confusion counts, accuracy and F1, over the whole log at once.
WITH events AS (
    SELECT DISTINCT *, (score > cutoff)::INT AS prediction, scored_at::DATE AS event_date
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(score) AND isfinite(cutoff)
)
SELECT model, event_date,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    avg((label = prediction)::INT) AS accuracy,
    (
        (tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
        + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)
    ) / (tn + fp + fn + tp) AS f1_weighted
FROM events
GROUP BY model, event_date
