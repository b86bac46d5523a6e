-- The columns of the six tables, listed even for a table without rows.
SELECT 'categories' AS table_name, column_name, column_type FROM (DESCRIBE categories)
UNION ALL SELECT 'competitions', column_name, column_type FROM (DESCRIBE competitions)
UNION ALL SELECT 'complexes', column_name, column_type FROM (DESCRIBE complexes)
UNION ALL SELECT 'venues', column_name, column_type FROM (DESCRIBE venues)
UNION ALL SELECT 'competitors', column_name, column_type FROM (DESCRIBE competitors)
UNION ALL SELECT 'competitor_rankings', column_name, column_type FROM (DESCRIBE competitor_rankings)
