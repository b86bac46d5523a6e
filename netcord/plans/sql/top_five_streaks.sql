WITH good_weeks AS (
    SELECT competitor_id, date_trunc('week', ranking_date)::DATE AS week,
           arg_max(rank_pos, ranking_date) AS weekly_rank
    FROM observations
    GROUP BY ALL
    HAVING weekly_rank <= 5),
breaks AS (
    SELECT *, lag(week) OVER (PARTITION BY competitor_id ORDER BY week) IS DISTINCT FROM (week - 7)
              AS opens
    FROM good_weeks),
runs AS (
    SELECT *, max(week) FILTER (opens) OVER (PARTITION BY competitor_id ORDER BY week) AS first_week
    FROM breaks)
SELECT competitor_id, first_week, max(week) AS last_week, count(*)::INT AS weeks,
       min(weekly_rank) AS best_rank
FROM runs
GROUP BY ALL
