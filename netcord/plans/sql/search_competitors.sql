SELECT competitor_id, name, country, rank_pos, points
FROM latest_observations JOIN competitors USING (competitor_id)
WHERE contains(strip_accents(lower(name)), 'ro') AND rank_pos BETWEEN 1 AND 100 AND points >= 50
