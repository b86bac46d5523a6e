SELECT 'competitions' AS table_name, 'category_id' AS column_name, competition_id AS row_key,
       category_id AS missing_value
FROM competitions ANTI JOIN categories USING (category_id)
WHERE category_id IS NOT NULL
UNION ALL
SELECT 'competitions', 'parent_id', competition_id, parent_id
FROM competitions
WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT competition_id FROM competitions)
UNION ALL
SELECT 'venues', 'complex_id', venue_id, complex_id
FROM venues ANTI JOIN complexes USING (complex_id)
WHERE complex_id IS NOT NULL
UNION ALL
SELECT 'competitor_rankings', 'competitor_id', rank_id::VARCHAR, competitor_id
FROM competitor_rankings ANTI JOIN competitors USING (competitor_id)
WHERE competitor_id IS NOT NULL
