SELECT competitor_id, ranking_date, rank_pos, movement,
       lag(ranking_date) OVER career AS previous_date,
       lag(rank_pos::BIGINT) OVER career - rank_pos AS places_gained,
       points - lag(points::BIGINT) OVER career AS points_gained,
       CASE WHEN previous_date = ranking_date - 7 THEN movement = places_gained END
           AS movement_agrees
FROM observations
WINDOW career AS (PARTITION BY competitor_id ORDER BY ranking_date)
