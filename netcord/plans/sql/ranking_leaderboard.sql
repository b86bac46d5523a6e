SELECT name, country, rank_pos, points, movement, competitions_played
FROM named_rankings
QUALIFY row_number() OVER (ORDER BY rank_pos, rank_id) <= 50
