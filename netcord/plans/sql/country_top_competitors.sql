SELECT country, (rank() OVER (PARTITION BY country ORDER BY points DESC))::INT AS national_rank,
       competitor_id, name, points, rank_pos
FROM latest_observations JOIN competitors USING (competitor_id)
QUALIFY national_rank <= 3
