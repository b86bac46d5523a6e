WITH pairs AS (
    SELECT country, country_code, count(*) AS row_count
    FROM (SELECT country, country_code FROM competitors
          UNION ALL SELECT country_name, country_code FROM venues)
    WHERE country <> ''
    GROUP BY ALL)
SELECT *, first(country_code) OVER commonest_first AS usual_code
FROM pairs
WINDOW commonest_first AS (
    PARTITION BY country ORDER BY country_code = 'UNK', row_count DESC, country_code)
QUALIFY country_code <> usual_code
