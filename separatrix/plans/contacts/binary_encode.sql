-- Yes and no as 1 and 0.
SELECT contact_id,
    CASE in_default WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS in_default,
    CASE housing WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS housing,
    CASE loan WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS loan,
    CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS y
FROM campaign_contacts
