SELECT sum(points)::BIGINT AS total_points, country, country_code
FROM named_rankings
WHERE country = 'Croatia' OR country_code = 'HRV'
GROUP BY ALL
