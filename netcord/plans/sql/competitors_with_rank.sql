SELECT competitor_id, name, rank_pos, points, movement, competitions_played
FROM competitors LEFT JOIN competitor_rankings USING (competitor_id)
