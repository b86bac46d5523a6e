SELECT count(DISTINCT country) AS countries_represented FROM competitors
