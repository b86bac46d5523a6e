SELECT category_name, count(*) AS competition_count FROM categorised GROUP BY ALL
