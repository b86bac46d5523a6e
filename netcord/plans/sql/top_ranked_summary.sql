SELECT * EXCLUDE (competitor_id) FROM top_ranked_competitors
