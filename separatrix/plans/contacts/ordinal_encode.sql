-- Education as an ordered code.
SELECT contact_id, education,
    list_position([
        'illiterate', 'basic.4y', 'basic.6y', 'basic.9y', 'high.school',
        'professional.course', 'university.degree'
    ], education) - 1 AS education_code
FROM campaign_contacts
