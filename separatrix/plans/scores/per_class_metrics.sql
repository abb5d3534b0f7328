-- Precision, recall and F1 of each class.
WITH offers AS (
    SELECT *, list_position(probabilities, list_max(probabilities)) - 1 AS prediction
    FROM offer_scores
    WHERE label BETWEEN 0 AND 4 AND len(probabilities) = 5
        AND len([p FOR p IN probabilities IF isfinite(p)]) = 5
), per_class AS (
    SELECT model, class_label,
        count(*) FILTER (label = class_label) AS n_support,
        count(*) FILTER (prediction = class_label) AS n_predicted,
        count(*) FILTER (label = class_label AND prediction = class_label) AS n_correct,
        n_correct / greatest(n_predicted, 1) AS class_precision,
        n_correct / greatest(n_support, 1) AS class_recall,
        2 * n_correct / greatest(n_support + n_predicted, 1) AS class_f1
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS class_label FROM offers)
    GROUP BY model, class_label
)
FROM per_class
