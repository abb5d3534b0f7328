-- The support-weighted mean of each class's ROC area against the rest.
WITH offers AS (
    SELECT *, list_position(probabilities, list_max(probabilities)) - 1 AS prediction
    FROM offer_scores
    WHERE label BETWEEN 0 AND 4 AND len(probabilities) = 5
        AND len([p FOR p IN probabilities IF isfinite(p)]) = 5
), scores AS (
    SELECT model, label AS truth, unnest(range(5)) AS class_label, unnest(probabilities) AS score
    FROM offers
), ranked AS (
    SELECT *, (truth = class_label)::INT AS label,
        rank() OVER (PARTITION BY model, class_label ORDER BY score)
            + (count(*) OVER (PARTITION BY model, class_label, score) - 1) / 2 AS midrank
    FROM scores
), areas AS (
    SELECT model, sum(label) AS support,
        (avg(midrank) FILTER (label = 1) - avg(midrank) FILTER (label = 0)) / count(*) + 0.5 AS area
    FROM ranked
    GROUP BY model, class_label
    HAVING support > 0
)
SELECT model, sum(support)::BIGINT AS n_rows, count(*)::INT AS n_classes,
    sum(support * area) / sum(support) AS auc
FROM areas
GROUP BY model
