SELECT upper(country_code) AS country_code,
       count(venue_id) AS venue_count,
       count(DISTINCT complex_id) AS complex_count,
       count(competitor_id) AS competitor_count,
       count(rank_id) AS ranked_count,
       coalesce(sum(points), 0)::BIGINT AS total_points,
       min(rank_pos) AS best_rank
FROM (SELECT * FROM venues
      UNION ALL BY NAME
      SELECT * FROM competitors LEFT JOIN latest_observations USING (competitor_id))
GROUP BY 1
