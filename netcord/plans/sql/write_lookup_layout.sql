SELECT table_name, column_name, value AS lookup_value, count(*) AS row_count
FROM stored_cells
WHERE table_name || '.' || column_name IN (
    'competitions.category_id', 'venues.country_code',
    'competitor_rankings.ranking_date', 'competitor_rankings.competitor_id')
GROUP BY ALL
