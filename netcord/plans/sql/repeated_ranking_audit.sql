WITH compared AS (
    SELECT ranking_date, line.points, line.rank_id < kept.rank_id AS is_surplus,
           (line.rank_pos, line.movement, line.points, line.competitions_played)
               = (kept.rank_pos, kept.movement, kept.points, kept.competitions_played) AS is_equal
    FROM competitor_rankings AS line JOIN observations AS kept USING (competitor_id, ranking_date))
SELECT ranking_date,
       count(*) AS ranking_rows,
       count(*) FILTER (NOT is_surplus) AS competitor_count,
       count(*) FILTER (is_surplus AND is_equal) AS repeated_rows,
       count(*) FILTER (NOT is_equal) AS superseded_rows,
       coalesce(sum(points) FILTER (is_surplus), 0)::BIGINT AS surplus_points
FROM compared
GROUP BY ALL
