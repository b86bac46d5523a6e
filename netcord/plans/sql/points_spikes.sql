SELECT rank_id, competitor_id, ranking_date, points,
       lag(points) OVER career AS points_before,
       lead(points) OVER career AS points_after
FROM observations
WINDOW career AS (PARTITION BY competitor_id ORDER BY ranking_date)
QUALIFY points > 10 AND points > greatest(points_before, points_after)::BIGINT * 10
