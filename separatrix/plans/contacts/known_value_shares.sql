-- Shares of the known answers in columns that have withheld ones.
WITH cells AS (
    FROM campaign_contacts UNPIVOT (category FOR column_name IN (
        job, marital, education, in_default, housing, loan,
        contact, contact_month, day_of_week, poutcome, y
    ))
)
SELECT column_name, category, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share
FROM cells
WHERE category <> 'unknown'
    AND column_name IN (SELECT column_name FROM cells WHERE category = 'unknown')
GROUP BY column_name, category
