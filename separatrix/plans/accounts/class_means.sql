-- The mean of each feature in each class.
WITH cells AS (
    SELECT account_id, label, unnest(range(24))::INT AS feature_index, unnest(features)::DOUBLE AS x
    FROM account_vectors
    WHERE len(features) = 24 AND len([v FOR v IN features IF isfinite(v)]) = 24
), training AS (
    FROM cells WHERE label IS NOT NULL
)
SELECT label, feature_index, count(*) AS n_rows, avg(x) AS mean
FROM training
GROUP BY ALL
