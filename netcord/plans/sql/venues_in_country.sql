SELECT * FROM venues WHERE country_name = 'Chile' OR country_code = 'CHL'
