SELECT ranking_date,
       (row_number() OVER (PARTITION BY ranking_date ORDER BY points DESC, rank_id))::INT AS place,
       competitor_id, name, points
FROM observations JOIN competitors USING (competitor_id)
QUALIFY place <= 10
