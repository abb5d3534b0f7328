-- The features and products of two features that are almost copies of each other within plans.
WITH accounts AS (
    SELECT account_id, label, features
    FROM account_vectors
    WHERE len(features) = 24 AND len([v FOR v IN features IF isfinite(v)]) = 24
        AND label IS NOT NULL
), terms AS (
    SELECT a, b, if(a < 0, '', 'x' || a || '*') || 'x' || b AS term
    FROM range(-1, 24) AS firsts(a) JOIN range(24) AS seconds(b) ON a <= b
), cells AS (
    SELECT account_id, label, a, b, term, if(a < 0, 1, features[a + 1]) * features[b + 1] AS x,
        x - min(x) OVER (PARTITION BY term, label) AS shifted
    FROM accounts, terms
), centred AS (
    SELECT *, shifted - avg(shifted) OVER (PARTITION BY term, label) AS deviation FROM cells
), columns AS (
    SELECT (a, b) AS place, term, list(deviation ORDER BY account_id) AS deviations,
        sqrt(sum(deviation ^ 2)) AS scale, count(*) - count(DISTINCT label) AS freedom
    FROM centred
    GROUP BY a, b, term
    HAVING scale > 0
)
SELECT p.term AS term_a, q.term AS term_b,
    list_dot_product(p.deviations, q.deviations) / p.freedom AS covariance,
    covariance * p.freedom / (p.scale * q.scale) AS correlation
FROM columns AS p JOIN columns AS q ON p.place < q.place
WHERE abs(correlation) >= 0.99
