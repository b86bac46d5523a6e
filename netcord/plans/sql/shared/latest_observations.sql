-- The observations on the greatest date of the whole rankings table.
SELECT * FROM observations WHERE ranking_date IN (SELECT max(ranking_date) FROM competitor_rankings)
