-- Every venue with its complex's name, if it has one.
SELECT * FROM venues LEFT JOIN complexes USING (complex_id)
