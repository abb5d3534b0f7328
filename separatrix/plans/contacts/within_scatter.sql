-- The sum of the two class covariances, with a ridge.
WITH usable AS (
    FROM campaign_contacts
    WHERE y IN ('yes', 'no') AND isfinite(age + 0e0 + attempts + days_since_last + prior_contacts)
        AND isfinite(balance) AND isfinite(price_index) AND isfinite(ref_rate)
), cells AS (
    FROM usable UNPIVOT (x FOR feature IN (
        age, attempts, days_since_last, prior_contacts, balance, price_index, ref_rate
    ))
), by_class AS (
    SELECT a.y, a.feature AS feature_a, b.feature AS feature_b, covar_samp(a.x, b.x) AS covariance
    FROM cells a JOIN cells b USING (contact_id)
    GROUP BY ALL
)
SELECT feature_a, feature_b,
    if(count(covariance) = 2, sum(covariance) + if(feature_a = feature_b, 1e-3, 0), NULL) AS scatter
FROM by_class
GROUP BY feature_a, feature_b
