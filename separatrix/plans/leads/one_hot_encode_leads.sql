-- Each lead version under the indicators of the contacts.
WITH cells AS (
    FROM campaign_contacts UNPIVOT (category FOR column_name IN (
        job, marital, contact, contact_month, day_of_week, poutcome
    ))
), levels AS (
    SELECT DISTINCT column_name, category,
        category = min(category) OVER (PARTITION BY column_name) AS is_dropped,
        list_position(
            ['job', 'marital', 'contact', 'contact_month', 'day_of_week', 'poutcome'], column_name
        ) AS place
    FROM cells
    WHERE category <> 'unknown'
), lists AS (
    SELECT column_name, place, list(category ORDER BY category) AS known FROM levels GROUP BY ALL
), answers AS (
    FROM (SELECT DISTINCT * FROM campaign_leads)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, contact, contact_month, day_of_week, poutcome
    ))
)
SELECT lead_id, revision,
    flatten(list([(l IS NOT DISTINCT FROM category)::INT FOR l IN known[2:]] ORDER BY place))
        AS indicators,
    (count(*) FILTER (category <> 'unknown' AND NOT list_contains(known, category)))::INT
        AS n_unseen
FROM answers JOIN lists USING (column_name)
GROUP BY lead_id, revision
