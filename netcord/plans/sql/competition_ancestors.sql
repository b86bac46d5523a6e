SELECT competition_id, ancestor_id, distance FROM chains WHERE distance > 0
