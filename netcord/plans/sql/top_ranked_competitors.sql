SELECT competitor_id, name, rank_pos, points FROM named_rankings WHERE rank_pos <= 5
