SELECT competition_id,
       CASE WHEN next_id IS NULL THEN 'rooted'
            WHEN next_id = competition_id THEN 'cyclic'
            WHEN next_id IN (SELECT competition_id FROM competitions) THEN 'below_cycle'
            ELSE 'orphaned' END AS status,
       CASE WHEN next_id IS NULL THEN ancestor_id END AS root_id,
       CASE WHEN next_id IS NULL THEN distance END AS depth
FROM chains
QUALIFY distance = max(distance) OVER (PARTITION BY competition_id)
