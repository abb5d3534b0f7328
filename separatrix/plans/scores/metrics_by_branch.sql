-- Accuracy and ROC area per model and branch.
WITH events AS (
    SELECT DISTINCT *, (score > cutoff)::INT AS prediction
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(score) AND isfinite(cutoff)
), ranked AS (
    SELECT model, branch_id, label, prediction,
        rank() OVER (PARTITION BY model, branch_id ORDER BY score)
            + (count(*) OVER (PARTITION BY model, branch_id, score) - 1) / 2 AS midrank
    FROM events LEFT JOIN campaign_contacts USING (contact_id)
)
SELECT model, branch_id, count(*) AS n_rows, avg((label = prediction)::INT) AS accuracy,
    list_avg([avg(1 - prediction) FILTER (label = 0), avg(prediction) FILTER (label = 1)])
        AS balanced_accuracy,
    (avg(midrank) FILTER (label = 1) - avg(midrank) FILTER (label = 0)) / count(*) + 0.5 AS auc
FROM ranked
GROUP BY model, branch_id
