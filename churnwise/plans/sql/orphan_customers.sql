WITH k AS (
  SELECT customerID FROM contract UNION SELECT customerID FROM internet
  UNION SELECT customerID FROM personal UNION SELECT customerID FROM phone
)
SELECT customerID,
       customerID IN (SELECT customerID FROM contract) AS in_contract,
       customerID IN (SELECT customerID FROM internet) AS in_internet,
       customerID IN (SELECT customerID FROM personal) AS in_personal,
       customerID IN (SELECT customerID FROM phone) AS in_phone
FROM k
WHERE customerID NOT IN (SELECT customerID FROM contract) OR customerID NOT IN (SELECT customerID FROM personal)
