-- Support-weighted F1 per model and week.
WITH events AS (
    SELECT DISTINCT *, (score > cutoff)::INT AS prediction,
        date_trunc('week', scored_at)::DATE AS week_start
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(score) AND isfinite(cutoff)
), counts AS (
    SELECT model, week_start,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp,
        count(*) AS n_rows
    FROM events
    GROUP BY model, week_start
)
SELECT model, week_start, n_rows,
    (
        (tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
        + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)
    ) / (tn + fp + fn + tp) AS f1_weighted
FROM counts
