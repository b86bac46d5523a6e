SELECT category_name, type, count(*) AS count_by_type FROM categorised GROUP BY ALL
