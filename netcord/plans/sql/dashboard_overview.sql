SELECT (SELECT * FROM total_competitors) AS total_competitors,
       (SELECT * FROM countries_represented) AS countries_represented,
       (SELECT * FROM highest_points) AS max_points
