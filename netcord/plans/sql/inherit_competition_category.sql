WITH nearest AS (
    SELECT chains.competition_id, category_id, category_name, ancestor_id AS source_id, distance
    FROM chains JOIN categorised ON categorised.competition_id = ancestor_id
    WHERE category_name IS NOT NULL
    QUALIFY distance = min(distance) OVER (PARTITION BY chains.competition_id))
SELECT * FROM (SELECT competition_id FROM competitions) LEFT JOIN nearest USING (competition_id)
