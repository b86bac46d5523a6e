-- Every competition with its category's name, if it has one.
SELECT * FROM competitions LEFT JOIN categories USING (category_id)
