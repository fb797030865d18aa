SELECT f.*, CAST(c.copy_no AS INTEGER) AS copy_no
FROM feature_table f, LATERAL (SELECT * FROM range(1, CASE WHEN f.churned = 1 THEN 4 ELSE 2 END)) AS c(copy_no)
