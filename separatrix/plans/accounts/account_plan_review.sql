-- The vote of every account's five nearest other labelled accounts, from all pairs.
WITH accounts AS (
    SELECT account_id, label, features::DOUBLE[24] AS x
    FROM account_vectors
    WHERE len(features) = 24 AND len([v FOR v IN features IF isfinite(v)]) = 24
), neighbours AS (
    SELECT a.account_id, a.label,
        unnest(arg_min(b.label, (array_distance(a.x, b.x), b.account_id), 5)) AS plan
    FROM accounts AS a JOIN accounts AS b ON a.account_id <> b.account_id AND b.label IS NOT NULL
    GROUP BY a.account_id, a.label
), tallies AS (
    SELECT *, count(*)::INT AS votes FROM neighbours GROUP BY ALL
)
SELECT account_id, label, NOT bool_or(plan = label) AS is_suspect,
    first(plan ORDER BY votes DESC, plan) AS prediction, max(votes) AS votes
FROM tallies
GROUP BY account_id, label
