SELECT country, count(*) AS ranking_rows, sum(points)::BIGINT AS total_points,
       total_points / ranking_rows AS avg_points, max(points) AS max_points,
       max(ranking_date) AS latest_date
FROM named_rankings
GROUP BY ALL
