SELECT table_name, row_key, row_key AS cause_key, 0 AS distance, column_name, missing_value
FROM check_foreign_keys
WHERE table_name <> 'competitions'
UNION ALL
SELECT table_name, competition_id, ancestor_id, distance, column_name, missing_value
FROM chains JOIN check_foreign_keys ON table_name = 'competitions' AND row_key = ancestor_id
QUALIFY row_number() OVER (PARTITION BY competition_id ORDER BY distance, column_name) = 1
