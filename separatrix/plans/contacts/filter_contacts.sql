-- Takers who withheld neither job nor education.
SELECT contact_id, job, education, age
FROM campaign_contacts
WHERE y = 'yes' AND job IS DISTINCT FROM 'unknown' AND education IS DISTINCT FROM 'unknown'
