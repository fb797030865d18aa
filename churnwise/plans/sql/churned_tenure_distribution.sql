SELECT tenure_months, rows, pct FROM (
  SELECT tenure_months, count(*) AS rows,
         100.0 * count(*) / sum(count(*)) OVER () AS pct
  FROM customer_view WHERE churned = 1 GROUP BY tenure_months
) WHERE tenure_months IS NOT NULL
