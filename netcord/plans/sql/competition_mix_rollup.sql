SELECT (3 - grouping(category_name) - grouping(gender) - grouping(type))::INT AS level,
       category_name, gender, type,
       count(*) AS competition_count,
       count(*) FILTER (parent_id IS NULL) AS top_level_count
FROM (SELECT * REPLACE (lower(trim(gender, ' ')) AS gender, lower(trim(type, ' ')) AS type)
      FROM categorised)
GROUP BY ROLLUP (category_name, gender, type)
HAVING count(*) > 0
