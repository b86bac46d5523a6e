WITH listings AS (
    SELECT DISTINCT competitor_id, date_trunc('week', ranking_date)::DATE AS week_start,
           min(week_start) OVER (PARTITION BY competitor_id) AS debut
    FROM observations),
moves AS (
    SELECT week_start, debut, was_listed
    FROM listings
    FULL JOIN (SELECT competitor_id, week_start + 7 AS week_start, true AS was_listed FROM listings)
    USING (competitor_id, week_start)),
calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE
           AS week_start
    FROM listings)
SELECT week_start,
       count(debut) AS listed,
       count(*) FILTER (debut = week_start) AS debuts,
       count(debut) FILTER (was_listed) AS stayed,
       count(*) FILTER (debut < week_start AND was_listed IS NULL) AS returned,
       count(*) FILTER (was_listed AND debut IS NULL) AS exits
FROM calendar LEFT JOIN moves USING (week_start)
GROUP BY week_start
