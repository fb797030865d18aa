WITH keys AS (
  SELECT DISTINCT 'internet' AS source, customerID AS customer_id FROM internet
  UNION ALL SELECT DISTINCT 'personal', customerID FROM personal
  UNION ALL SELECT DISTINCT 'phone', customerID FROM phone
), contract_keys AS (SELECT DISTINCT customerID AS contract_id FROM contract),
orphans AS MATERIALIZED (SELECT * FROM keys ANTI JOIN contract_keys ON contract_id = customer_id),
pairs AS MATERIALIZED (SELECT * FROM orphans JOIN contract_keys ON levenshtein(customer_id, contract_id) = 1)
SELECT p.source, p.customer_id, contract_id, count(*) OVER (PARTITION BY p.source, p.customer_id) AS candidates,
       k.customer_id IS NOT NULL AS already_present
FROM pairs p LEFT JOIN keys k ON k.source = p.source AND k.customer_id = contract_id
