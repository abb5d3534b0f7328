-- The sample covariance matrix of each class.
WITH cells AS (
    SELECT account_id, label, unnest(range(24))::INT AS feature_index, unnest(features)::DOUBLE AS x
    FROM account_vectors
    WHERE len(features) = 24 AND len([v FOR v IN features IF isfinite(v)]) = 24
), training AS (
    FROM cells WHERE label IS NOT NULL
)
SELECT a.label, a.feature_index AS i, b.feature_index AS j, count(*) AS n_rows,
    covar_samp(a.x, b.x) AS covariance
FROM training a JOIN training b USING (account_id)
GROUP BY ALL
