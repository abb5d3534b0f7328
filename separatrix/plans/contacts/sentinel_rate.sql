-- Withheld answers per column.
WITH cells AS (
    FROM campaign_contacts UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, education, in_default, housing, loan,
        contact, contact_month, day_of_week, poutcome, y
    ))
)
SELECT column_name, count(*) AS n_rows,
    count(*) FILTER (category = 'unknown') AS n_unknown,
    100 * n_unknown / n_rows AS pct_unknown
FROM cells
GROUP BY column_name
HAVING n_unknown > 0
