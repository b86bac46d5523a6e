SELECT competitor_id, name,
       count(ranking_date) AS dates_ranked,
       count(*) FILTER (rank_pos <= 5) AS dates_in_top_five,
       min(ranking_date) AS first_date,
       max(ranking_date) AS last_date,
       min(rank_pos) AS best_rank,
       first(ranking_date ORDER BY rank_pos, ranking_date) AS best_rank_date,
       max(points) AS peak_points,
       median(points::DOUBLE) AS median_points,
       last(rank_pos ORDER BY ranking_date) AS last_rank
FROM competitors LEFT JOIN observations USING (competitor_id)
GROUP BY ALL
