SELECT value, row_number() OVER (ORDER BY value COLLATE "binary") AS position
FROM (SELECT DISTINCT TotalCharges AS value FROM contract WHERE TotalCharges IS NOT NULL)
