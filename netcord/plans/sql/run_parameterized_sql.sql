SELECT category_name, count(*) AS competition_count, count(DISTINCT parent_id) AS parent_count
FROM categorised
WHERE competition_name LIKE '%Men''s%' AND gender = 'men'
GROUP BY ALL
