SELECT above.competition_id, above.competition_name,
       count(*) FILTER (distance = 1) AS child_count,
       count(*) AS descendant_count,
       count(*) FILTER (lower(below.type) = 'doubles') AS doubles_count,
       max(distance) AS height
FROM competition_ancestors
JOIN competitions AS below USING (competition_id)
JOIN competitions AS above ON above.competition_id = ancestor_id
GROUP BY ALL
