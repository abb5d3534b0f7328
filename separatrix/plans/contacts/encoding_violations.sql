-- Cells that cannot be coded.
WITH numbers AS (
    FROM campaign_contacts UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        age, attempts, days_since_last, prior_contacts, balance, price_index, ref_rate
    ))
), texts AS (
    FROM campaign_contacts UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        y, in_default, housing, loan, education
    ))
)
SELECT contact_id, column_name, if(number IS NULL, 'missing', 'not_finite') AS reason,
    NULL::VARCHAR AS bad_text
FROM numbers
WHERE number IS NULL OR NOT isfinite(number)
UNION ALL
SELECT contact_id, column_name, if(category IS NULL, 'missing', 'unlisted'), category
FROM texts
WHERE category IS NULL OR NOT CASE column_name
    WHEN 'y' THEN category IN ('yes', 'no')
    WHEN 'education' THEN category IN (
        'illiterate', 'basic.4y', 'basic.6y', 'basic.9y', 'high.school',
        'professional.course', 'university.degree', 'unknown'
    )
    ELSE category IN ('yes', 'no', 'unknown')
END
