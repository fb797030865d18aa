SELECT 'contract' AS source, customerID, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM contract c2 WHERE c2.customerID = c.customerID)) AS distinct_rows
FROM contract c GROUP BY customerID HAVING count(*) > 1
UNION ALL
SELECT 'internet', customerID, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM internet c2 WHERE c2.customerID = c.customerID))
FROM internet c GROUP BY customerID HAVING count(*) > 1
UNION ALL
SELECT 'personal', customerID, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM personal c2 WHERE c2.customerID = c.customerID))
FROM personal c GROUP BY customerID HAVING count(*) > 1
UNION ALL
SELECT 'phone', customerID, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM phone c2 WHERE c2.customerID = c.customerID))
FROM phone c GROUP BY customerID HAVING count(*) > 1
