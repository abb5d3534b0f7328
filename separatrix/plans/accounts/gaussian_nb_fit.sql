-- The parameters of Gaussian naive Bayes.
WITH cells AS (
    SELECT account_id, label, unnest(range(24))::INT AS feature_index, unnest(features)::DOUBLE AS x
    FROM account_vectors
    WHERE len(features) = 24 AND len([v FOR v IN features IF isfinite(v)]) = 24
), training AS (
    FROM cells WHERE label IS NOT NULL
), smoothing AS (
    SELECT 1e-9 * max(v) AS extra FROM (SELECT var_pop(x) AS v FROM training GROUP BY feature_index)
), model AS (
    SELECT label, feature_index,
        count(*) / (SELECT count(DISTINCT account_id) FROM training) AS prior,
        avg(x) AS mean, var_pop(x) + (FROM smoothing) AS variance
    FROM training
    GROUP BY label, feature_index
)
FROM model
