SELECT 'competitions_by_category' AS dataset, category_name AS label, competition_count AS value
FROM competition_count_by_category
UNION ALL SELECT 'venues_by_country', * FROM venues_by_country_series
UNION ALL SELECT 'country_analysis', country, competitor_count FROM country_analysis
UNION ALL SELECT 'total_competitors', NULL, * FROM total_competitors
UNION ALL SELECT 'countries_represented', NULL, * FROM countries_represented
UNION ALL SELECT 'highest_points', NULL, * FROM highest_points
UNION ALL SELECT 'competition_list', NULL, count(*) FROM competitions_with_category
UNION ALL SELECT 'venue_list', NULL, count(*) FROM venue_directory
UNION ALL SELECT 'leaderboard', NULL, count(*) FROM ranking_leaderboard
UNION ALL SELECT 'top_five', NULL, count(*) FROM top_ranked_summary
