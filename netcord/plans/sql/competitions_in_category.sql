SELECT * EXCLUDE (category_name) FROM categorised WHERE category_name = 'ITF Men'
