SELECT competitor_id, name, points, ranking_date
FROM named_rankings
WHERE ranking_date IN (SELECT max(ranking_date) FROM competitor_rankings)
QUALIFY row_number() OVER (ORDER BY points DESC, rank_id) <= 10
