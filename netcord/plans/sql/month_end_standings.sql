WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(ranking_date)), max(ranking_date), INTERVAL 1 MONTH))) AS month_end
    FROM observations)
SELECT month_end, competitor_id, ranking_date, rank_pos, points
FROM month_ends JOIN observations ON ranking_date BETWEEN month_end - 27 AND month_end
QUALIFY ranking_date = max(ranking_date) OVER (PARTITION BY month_end, competitor_id)
