SELECT * EXCLUDE (timezone) FROM venue_directory
