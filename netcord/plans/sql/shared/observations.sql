-- The ranking row loaded last for each competitor and date.
SELECT *
FROM competitor_rankings
WHERE competitor_id IS NOT NULL AND ranking_date IS NOT NULL
QUALIFY rank_id = max(rank_id) OVER (PARTITION BY competitor_id, ranking_date)
