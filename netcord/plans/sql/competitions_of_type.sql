SELECT * FROM competitions WHERE type ILIKE 'doubles'
