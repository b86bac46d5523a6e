SELECT competitor_id, ranking_date, rank_pos, points,
       lag(ranking_date) OVER career AS previous_date,
       lag(rank_pos) OVER career AS previous_rank,
       previous_rank::BIGINT - rank_pos AS places_gained
FROM observations
WINDOW career AS (PARTITION BY competitor_id ORDER BY ranking_date)
QUALIFY lead(ranking_date) OVER career IS NULL
