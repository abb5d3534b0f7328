-- The covariance of the embeddings within their classes.
WITH cells AS (
    SELECT vec_id, label, unnest(range(64))::INT AS feature_index, unnest(embedding)::DOUBLE AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64
), training AS (
    FROM cells WHERE label IS NOT NULL
), centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY label, feature_index) AS d FROM training
)
SELECT a.feature_index AS i, b.feature_index AS j,
    sum(a.d * b.d) / nullif(count(*) - count(DISTINCT a.label), 0) AS covariance
FROM centred a JOIN centred b USING (vec_id)
GROUP BY ALL
