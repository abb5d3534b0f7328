-- The name and narrowest type of each field of each export file.
WITH unmarked AS (
    SELECT *, if(line_no = 1 AND raw_line[1] = chr(65279), raw_line[2:], raw_line) AS line
    FROM contact_export_lines
), texts AS (
    SELECT *, regexp_replace(line, '\r$', '') || ';' AS text
    FROM unmarked
), split AS (
    SELECT *, regexp_full_match(text, '(("([^"]|"")*"|[^";]*);)*') AS well_formed,
        [
            if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2])
            FOR f IN regexp_extract_all(text, '("([^"]|"")*"|[^";]*);')
        ] AS fields
    FROM texts
), cells AS (
    SELECT file_name, line_no, field_no::INT AS field_no,
        if(well_formed AND len(fields) = 19, fields[field_no], NULL) AS cell,
        if(line_no <> 1, nullif(cell, ''), NULL) AS v
    FROM (SELECT *, unnest(range(1, 20)) AS field_no FROM split)
)
SELECT file_name, field_no, max(cell) FILTER (line_no = 1) AS column_name, count(v) AS n_values,
    CASE WHEN count(v) = 0 THEN NULL
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) AND count(try_cast(v AS BIGINT)) = count(v)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, 'nan|-?inf|-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'))
            THEN 'double'
        ELSE 'string' END AS inferred_type
FROM cells
GROUP BY file_name, field_no
