SELECT rank_id, competitor_id, date_before, date_after,
       IF(date_before = date_after, date_before, NULL) AS ranking_date
FROM (SELECT *, last_value(ranking_date IGNORE NULLS) OVER (ORDER BY rank_id) AS date_before,
             last_value(ranking_date IGNORE NULLS) OVER (ORDER BY rank_id DESC) AS date_after
      FROM competitor_rankings) AS stored
WHERE stored.ranking_date IS NULL
