SELECT complex_name, count(*) AS venues_count
FROM venues JOIN complexes USING (complex_id)
GROUP BY ALL
HAVING venues_count > 1
