SELECT competitor_id, name, rank_pos, movement FROM named_rankings WHERE movement = 0
