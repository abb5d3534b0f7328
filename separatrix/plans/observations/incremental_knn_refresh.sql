-- Each observation's vote among its scenario's five nearest labelled rows of earlier months.
WITH usable AS (
    SELECT obs_id, scenario_id, x1, x2, label, date_trunc('month', loaded_on)::DATE AS month_start
    FROM observations
    WHERE scenario_id IS NOT NULL AND isfinite(x1) AND isfinite(x2)
),
polls AS (
    SELECT
        asker.obs_id,
        min_by(
            voter.label,
            (pow(asker.x1 - voter.x1, 2) + pow(asker.x2 - voter.x2, 2), voter.obs_id),
            5
        ) AS labels
    FROM usable AS asker
    JOIN usable AS voter
        ON voter.scenario_id = asker.scenario_id AND voter.month_start < asker.month_start
    WHERE voter.label IN (0, 1)
    GROUP BY asker.obs_id
)
SELECT
    obs_id, scenario_id, month_start, label,
    (list_avg(labels) > 0.5)::INTEGER AS prediction,
    list_avg(labels) AS score
FROM usable LEFT JOIN polls USING (obs_id)
