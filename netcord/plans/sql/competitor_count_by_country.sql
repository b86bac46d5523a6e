SELECT country, count(*) AS competitor_count FROM competitors GROUP BY ALL
