SELECT competition_id, competition_name, type, gender, category_name FROM categorised
