-- The label beside the seven numeric features.
SELECT contact_id, CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
    [if(isfinite(x), x, NULL) FOR x IN numbers] AS features,
    label IS NOT NULL AND list_count(features) = 7 AS is_complete
FROM (
    SELECT *, [
        age, attempts, days_since_last, prior_contacts, balance, price_index, ref_rate
    ] AS numbers
    FROM campaign_contacts
)
