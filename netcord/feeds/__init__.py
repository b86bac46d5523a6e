"""Parse raw JSON responses, validate the rows and load them into the store."""
