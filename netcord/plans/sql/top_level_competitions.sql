SELECT * FROM competitions WHERE parent_id IS NULL
