-- Every value of the six tables as text.
SELECT 'categories' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM categories)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'competitions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM competitions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'complexes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM complexes)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'venues', * FROM (SELECT COLUMNS(*)::VARCHAR FROM venues)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'competitors', * FROM (SELECT COLUMNS(*)::VARCHAR FROM competitors)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'competitor_rankings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM competitor_rankings)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
