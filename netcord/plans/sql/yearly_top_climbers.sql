WITH seasons AS (
    SELECT year(ranking_date)::INT AS season, competitor_id, name,
           arg_min(rank_pos, ranking_date) AS first_rank,
           arg_max(rank_pos, ranking_date) AS last_rank,
           first_rank::BIGINT - last_rank AS places_gained
    FROM observations JOIN competitors USING (competitor_id)
    GROUP BY 1, 2, 3)
SELECT season,
       (row_number() OVER (PARTITION BY season ORDER BY places_gained DESC, competitor_id))::INT
           AS place,
       * EXCLUDE (season)
FROM seasons
WHERE places_gained > 0
QUALIFY place <= 10
