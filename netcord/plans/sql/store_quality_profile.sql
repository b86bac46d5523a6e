SELECT table_name, column_name,
       count(cell.column_name) AS row_count,
       count(cell.column_name) - count(value) AS null_count,
       count(*) FILTER (value = if(column_name = 'country_code', 'UNK', '')) AS default_count,
       count(*) FILTER (starts_with(value, ' ') OR ends_with(value, ' ')) AS padded_count,
       count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS longest
FROM stored_columns LEFT JOIN stored_cells AS cell USING (table_name, column_name)
WHERE table_name <> 'competitor_rankings'
GROUP BY 1, 2
