-- Current leads who accepted an earlier offer and are not known to be in default.
SELECT DISTINCT lead_id, revision, contact, in_default
FROM campaign_leads
QUALIFY revision = max(revision) OVER (PARTITION BY lead_id)
    AND poutcome = 'accepted' AND in_default IS DISTINCT FROM 'yes'
