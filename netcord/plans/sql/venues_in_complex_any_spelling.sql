SELECT * EXCLUDE (complex_name)
FROM sited_venues
WHERE strip_accents(lower(complex_name)) = 'nacional'
