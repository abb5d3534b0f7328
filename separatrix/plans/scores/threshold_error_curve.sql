-- Counts and rates at every distinct score.
WITH events AS (
    SELECT DISTINCT * FROM score_log WHERE label IN (0, 1) AND isfinite(score)
), points AS (
    SELECT DISTINCT model, score + 0 AS threshold, dense_rank() OVER falling AS point_no,
        (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp,
        sum(label) OVER whole AS positives, sum(1 - label) OVER whole AS negatives
    FROM events
    WINDOW falling AS (PARTITION BY model ORDER BY score DESC), whole AS (PARTITION BY model)
)
SELECT model, point_no, threshold, tp, fp, tp / nullif(positives, 0) AS tpr,
    fp / nullif(negatives, 0) AS fpr, (fp + positives - tp)::BIGINT AS n_errors
FROM points
