SELECT country_name, count(*) AS venues_in_country FROM venues GROUP BY ALL
