SELECT max(points) AS max_points FROM competitor_rankings
