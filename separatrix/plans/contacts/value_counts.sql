-- Each answer's count and rank in its column.
WITH cells AS (
    FROM campaign_contacts UNPIVOT (category FOR column_name IN (
        job, marital, education, in_default, housing, loan,
        contact, contact_month, day_of_week, poutcome, y
    ))
)
SELECT column_name, category, count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category)::INT
        AS category_rank
FROM cells
GROUP BY column_name, category
