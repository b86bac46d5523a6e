SELECT parent_id, parent_name, competition_id AS child_id, competition_name AS child_name
FROM competitions
JOIN (SELECT competition_id AS parent_id, competition_name AS parent_name FROM competitions)
USING (parent_id)
