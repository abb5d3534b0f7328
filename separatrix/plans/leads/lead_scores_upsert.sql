-- The naive Bayes log-odds of each lead's highest revision.
WITH usable AS (
    FROM campaign_contacts
    WHERE y IN ('yes', 'no') AND isfinite(age + 0e0 + attempts + days_since_last + prior_contacts)
        AND isfinite(balance) AND isfinite(price_index) AND isfinite(ref_rate)
), cells AS (
    FROM usable UNPIVOT (x FOR feature IN (
        age, attempts, days_since_last, prior_contacts, balance, price_index, ref_rate
    ))
), smoothing AS (
    SELECT 1e-9 * max(v) AS extra FROM (SELECT var_pop(x) AS v FROM cells GROUP BY feature)
), model AS (
    SELECT feature, if(y = 'yes', 1, -1) AS sign, count(*) AS n, avg(x) AS mean,
        var_pop(x) + (FROM smoothing) AS variance
    FROM cells
    GROUP BY feature, y
), latest AS (
    FROM campaign_leads QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY revision DESC) = 1
), terms AS (
    SELECT lead_id, revision, coalesce(isfinite(x), false) AS is_finite,
        sign * (ln(n) / 7 - (ln(variance) + (x - mean) ^ 2 / variance) / 2) AS term
    FROM latest UNPIVOT INCLUDE NULLS (x FOR feature IN (
        age, attempts, days_since_last, prior_contacts, balance, price_index, ref_rate
    )) JOIN model USING (feature)
)
SELECT lead_id, revision, if(bool_and(is_finite), sum(term), NULL) AS log_odds,
    (log_odds > 0)::INT AS prediction
FROM terms
GROUP BY lead_id, revision
