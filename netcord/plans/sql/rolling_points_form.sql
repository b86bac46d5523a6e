SELECT competitor_id, ranking_date, points,
       count(*) OVER recent AS window_count,
       (sum(points) OVER recent)::DOUBLE / window_count AS mean_points,
       min(rank_pos) OVER recent AS best_rank,
       coalesce(points > max(points) OVER earlier, true) AS career_high
FROM observations
WINDOW recent AS (PARTITION BY competitor_id ORDER BY ranking_date
                  RANGE BETWEEN INTERVAL 83 DAYS PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY competitor_id ORDER BY ranking_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
