SELECT * EXCLUDE (country_code, complex_id) FROM venues
