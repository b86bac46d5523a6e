SELECT complex_name, count(*) AS venue_count FROM sited_venues GROUP BY ALL
