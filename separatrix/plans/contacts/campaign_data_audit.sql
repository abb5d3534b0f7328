-- Type, present cells, distinct values and withheld answers of every column.
WITH cleaned AS (
    SELECT * REPLACE (
        nullif(balance, 'nan') + 0 AS balance,
        nullif(price_index, 'nan') + 0 AS price_index,
        nullif(ref_rate, 'nan') + 0 AS ref_rate
    )
    FROM campaign_contacts
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), types AS (
    SELECT column_name,
        CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE campaign_contacts)
)
SELECT column_name, data_type, count(*) AS n_rows, count(cell) AS n_present,
    count(DISTINCT cell) AS n_distinct,
    count(*) FILTER (cell = 'unknown') AS n_unknown,
    100 * n_unknown / n_rows AS pct_unknown,
    n_unknown > 0 AS needs_imputation
FROM cells JOIN types USING (column_name)
GROUP BY column_name, data_type
