-- The best midpoint between neighbouring rows with different labels.
WITH events AS (
    SELECT DISTINCT * FROM score_log WHERE label IN (0, 1) AND isfinite(score)
), cuts AS (
    SELECT model, label <> lag(label) OVER in_order AS is_candidate,
        (score + lag(score) OVER in_order) / 2 AS cut,
        sum(label) OVER (PARTITION BY model) + sum(1 - 2 * label) OVER at_or_above AS errors
    FROM events
    WINDOW in_order AS (PARTITION BY model ORDER BY score, label, score_id),
        at_or_above AS (PARTITION BY model ORDER BY score DESC)
)
SELECT model, count(*) AS n_rows,
    first(cut ORDER BY errors, cut) FILTER (is_candidate) AS threshold,
    (min(errors) FILTER (is_candidate))::BIGINT AS n_errors
FROM cuts
GROUP BY model
