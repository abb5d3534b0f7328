-- The ROC area from the mean ranks of the two classes.
WITH events AS (
    SELECT DISTINCT * FROM score_log WHERE label IN (0, 1) AND isfinite(score)
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model ORDER BY score)
            + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS midrank
    FROM events
)
SELECT model, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    (avg(midrank) FILTER (label = 1) - avg(midrank) FILTER (label = 0)) / count(*) + 0.5 AS auc
FROM ranked
GROUP BY model
