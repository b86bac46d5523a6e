WITH totals AS (
    SELECT country, ranking_date, count(*) AS ranked_count, sum(points)::BIGINT AS total_points
    FROM observations JOIN competitors USING (competitor_id)
    GROUP BY ALL)
SELECT this.*,
       this.total_points / nullif(sum(this.total_points) OVER (PARTITION BY this.ranking_date), 0)
           AS points_share,
       this.total_points - earlier.total_points AS points_change
FROM totals AS this
LEFT JOIN totals AS earlier
    ON earlier.country = this.country AND earlier.ranking_date = this.ranking_date - 7
