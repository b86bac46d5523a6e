SELECT country_name, venues_in_country AS venues FROM venue_count_by_country
