WITH counts AS (
  SELECT type, tenure_months, count(*) AS n, sum(churned) AS churned_customers
  FROM customer_view WHERE tenure_months >= 0 GROUP BY ALL
), risk AS (
  SELECT type, tenure_months, churned_customers,
         sum(n) OVER (PARTITION BY type ORDER BY tenure_months DESC) AS at_risk
  FROM counts
)
SELECT type, tenure_months, CAST(at_risk AS BIGINT) AS at_risk, CAST(churned_customers AS BIGINT) AS churned_customers,
       product(1 - churned_customers / at_risk) OVER (PARTITION BY type ORDER BY tenure_months) AS retention
FROM risk
