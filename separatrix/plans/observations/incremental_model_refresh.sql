-- A fresh Fisher fit on all rows loaded up to each month.
WITH finite AS (
    FROM observations WHERE isfinite(x1) AND isfinite(x2)
), months AS (
    SELECT DISTINCT scenario_id, date_trunc('month', loaded_on)::DATE AS month_start
    FROM finite
    WHERE label IN (0, 1)
), history AS (
    FROM months JOIN finite USING (scenario_id) WHERE loaded_on <= last_day(month_start)
), classes AS (
    SELECT scenario_id, month_start, label, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2,
        covar_samp(x1, x1) AS s11, covar_samp(x1, x2) AS s12, covar_samp(x2, x2) AS s22
    FROM history
    WHERE label IN (0, 1)
    GROUP BY ALL
), systems AS (
    SELECT scenario_id, month_start,
        coalesce(max(n) FILTER (label = 0), 0) AS n0, coalesce(max(n) FILTER (label = 1), 0) AS n1,
        sum(s11) + 1e-3 AS a, sum(s12) AS b, sum(s22) + 1e-3 AS c,
        sum((2 * label - 1) * m1) AS d1, sum((2 * label - 1) * m2) AS d2,
        avg(m1) AS centre1, avg(m2) AS centre2,
        if(least(n0, n1) >= 2, a * c - b * b, NULL) AS det
    FROM classes
    GROUP BY scenario_id, month_start
)
SELECT scenario_id, month_start, n0, n1, (c * d1 - b * d2) / det AS w1,
    (a * d2 - b * d1) / det AS w2, w1 * centre1 + w2 * centre2 AS midpoint
FROM systems
