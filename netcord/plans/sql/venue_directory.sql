SELECT venue_id, venue_name, city_name, country_name, complex_name, timezone FROM sited_venues
