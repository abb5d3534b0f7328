-- The calls that each two indicators of different columns have in common.
WITH cells AS (
    SELECT contact_id, branch_id,
        unnest(range(7)) AS place,
        unnest(
            ['job', 'marital', 'contact', 'contact_month', 'day_of_week', 'poutcome', 'branch_id']
        ) AS column_name,
        unnest(
            [job, marital, contact, contact_month, day_of_week, poutcome, branch_id::VARCHAR]
        ) AS category
    FROM campaign_contacts
), indicators AS (
    SELECT contact_id, place, column_name || '_' || category AS indicator
    FROM cells
    WHERE category <> 'unknown'
    QUALIFY rank() OVER (PARTITION BY place ORDER BY if(place = 6, branch_id, 0), category) > 1
)
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(*) AS n_rows
FROM indicators AS a JOIN indicators AS b ON a.contact_id = b.contact_id AND a.place < b.place
GROUP BY ALL
