-- The indicator of every level but each column's first.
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
)
SELECT column_name, category, is_dropped,
    if(is_dropped, NULL, column_name || '_' || category) AS indicator_name,
    if(is_dropped, NULL, row_number() OVER in_order - 1)::INT AS indicator_index
FROM levels
WINDOW in_order AS (PARTITION BY is_dropped ORDER BY place, category)
