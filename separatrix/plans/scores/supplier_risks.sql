-- The error rate of every outside model, by task.
WITH events AS (
    SELECT DISTINCT *, (score > cutoff)::INT AS prediction
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(score) AND isfinite(cutoff)
), offers AS (
    SELECT *, list_position(probabilities, list_max(probabilities)) - 1 AS prediction
    FROM offer_scores
    WHERE label BETWEEN 0 AND 4 AND len(probabilities) = 5
        AND len([p FOR p IN probabilities IF isfinite(p)]) = 5
)
SELECT task, model, count(*) AS n_rows, avg((label <> prediction)::INT) AS risk
FROM (
    SELECT 'take_up' AS task, model, label, prediction FROM events
    UNION ALL SELECT 'product_choice', model, label, prediction FROM offers
)
GROUP BY task, model
