SELECT * FROM consolidated
