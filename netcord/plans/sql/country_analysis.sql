-- The mean is taken to four decimals in integer arithmetic, so that halves are exact.
SELECT country, n AS competitor_count,
       (sign(total) * ((abs(total) * 20000 + n) // (2 * n)))::DOUBLE / 10000 AS avg_points
FROM (SELECT country, count(*) AS n, sum(points) AS total FROM named_rankings GROUP BY ALL)
