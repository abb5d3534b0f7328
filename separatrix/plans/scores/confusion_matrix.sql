-- All 25 cells of each model's confusion matrix.
WITH offers AS (
    SELECT *, list_position(probabilities, list_max(probabilities)) - 1 AS prediction
    FROM offer_scores
    WHERE label BETWEEN 0 AND 4 AND len(probabilities) = 5
        AND len([p FOR p IN probabilities IF isfinite(p)]) = 5
)
SELECT model, (cell // 5)::INT AS label, (cell % 5)::INT AS prediction,
    count(*) FILTER (own_cell = cell) AS n_rows
FROM (SELECT model, 5 * label + prediction AS own_cell, unnest(range(25)) AS cell FROM offers)
GROUP BY model, cell
