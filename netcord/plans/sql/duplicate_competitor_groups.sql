-- Compares every pair in a country. Two names are within one edit if they agree before some
-- position and again after the longer one's character there.
WITH RECURSIVE people AS (
    SELECT *, strip_accents(lower(name)) AS folded, length(folded) AS size
    FROM competitors
    WHERE folded <> ''),
pairs AS (
    SELECT long.competitor_id AS one, short.competitor_id AS other
    FROM people AS long JOIN people AS short USING (country_code)
    WHERE long.size - short.size IN (0, 1)
      AND (long.size < 5 OR left(long.folded, 2) = left(short.folded, 2)
                         OR right(long.folded, 2) = right(short.folded, 2))
      AND list_bool_or([left(long.folded, i) = left(short.folded, i)
                        AND ends_with(short.folded, substr(long.folded, i + 2))
                        FOR i IN range(long.size)])),
links AS (SELECT one, other FROM pairs UNION SELECT other, one FROM pairs),
reached AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT competitor_id, name, min(other) AS group_id, count(*) AS group_size
FROM competitors JOIN reached ON one = competitor_id
GROUP BY ALL
HAVING group_size > 1
