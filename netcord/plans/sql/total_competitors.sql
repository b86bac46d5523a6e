SELECT count(*) AS total_competitors FROM competitors
