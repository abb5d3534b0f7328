-- Columns with a withheld answer.
WITH cells AS (
    FROM campaign_contacts UNPIVOT (category FOR column_name IN (
        job, marital, education, in_default, housing, loan,
        contact, contact_month, day_of_week, poutcome, y
    ))
)
SELECT DISTINCT column_name FROM cells WHERE category = 'unknown'
