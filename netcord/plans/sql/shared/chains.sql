-- Each competition with itself and every ancestor, found one step at a time.
WITH RECURSIVE walk AS (
    SELECT competition_id, competition_id AS ancestor_id, parent_id AS next_id, 0 AS distance,
           [competition_id] AS seen
    FROM competitions
    UNION ALL
    SELECT walk.competition_id, above.competition_id, above.parent_id, distance + 1,
           list_append(seen, above.competition_id)
    FROM walk JOIN competitions AS above ON above.competition_id = next_id
    WHERE NOT list_contains(seen, next_id))
SELECT * EXCLUDE (seen) FROM walk
