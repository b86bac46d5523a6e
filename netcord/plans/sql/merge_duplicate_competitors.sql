SELECT rank_id, rank_pos, movement, points, competitions_played, ranking_date,
       ranked.competitor_id AS original_id,
       coalesce(group_id, ranked.competitor_id) AS competitor_id, kept.name,
       IF(group_id IS NULL OR ranking_date IS NULL, NULL,
          nullif(max(rank_id) OVER (PARTITION BY group_id, ranking_date), rank_id)) AS replaced_by
FROM competitor_rankings AS ranked
LEFT JOIN duplicate_competitor_groups AS grouped ON grouped.competitor_id = ranked.competitor_id
LEFT JOIN competitors AS kept ON kept.competitor_id = coalesce(group_id, ranked.competitor_id)
