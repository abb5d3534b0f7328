-- Daily withheld and missing answers, over the whole feed at once.
WITH cells AS (
    FROM (SELECT DISTINCT * FROM campaign_leads)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, education, in_default, housing, loan,
        contact, contact_month, day_of_week, poutcome
    ))
)
SELECT updated_at::DATE AS event_date, column_name, count(*) AS n_rows,
    count(*) FILTER (category = 'unknown') AS n_unknown,
    count(*) FILTER (category IS NULL) AS n_null,
    100 * n_unknown / n_rows AS pct_unknown
FROM cells
GROUP BY event_date, column_name
