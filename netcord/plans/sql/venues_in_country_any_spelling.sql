SELECT *
FROM venues
WHERE strip_accents(lower(country_name)) = 'chile' OR strip_accents(lower(country_code)) = 'chl'
