WITH pooled AS (
    SELECT *, nullif(trim(strip_accents(lower(old_name)), ' '), '') AS folded,
           IF(old_code ~ '[A-Za-z]{3}', nullif(upper(old_code), 'UNK'), NULL) AS own_code
    FROM (SELECT 'venues' AS table_name, venue_id AS row_key, country_name AS old_name,
                 country_code AS old_code
          FROM venues
          UNION ALL SELECT 'competitors', competitor_id, country, country_code FROM competitors)),
usual_codes AS (
    SELECT folded, own_code AS usual_code FROM pooled WHERE own_code IS NOT NULL
    GROUP BY folded, own_code
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, own_code) = 1),
resolved AS (
    SELECT *, coalesce(own_code, usual_code) AS code
    FROM pooled LEFT JOIN usual_codes USING (folded)),
usual_names AS (
    SELECT code, old_name AS usual_name FROM resolved WHERE folded IS NOT NULL
    GROUP BY code, old_name
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, old_name) = 1)
SELECT table_name, row_key, coalesce(usual_name, old_name) AS country_name,
       coalesce(code, old_code) AS country_code,
       country_name <> old_name OR country_code <> old_code AS changed
FROM resolved LEFT JOIN usual_names USING (code)
