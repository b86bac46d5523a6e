-- Ranking rows whose competitor exists, with that competitor.
SELECT * FROM competitor_rankings JOIN competitors USING (competitor_id)
