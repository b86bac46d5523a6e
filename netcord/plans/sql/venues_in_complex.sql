SELECT * EXCLUDE (complex_name) FROM sited_venues WHERE complex_name = 'Nacional'
