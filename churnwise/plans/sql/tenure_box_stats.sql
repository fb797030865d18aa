WITH q AS (
  SELECT churned, quantile_cont(tenure_months, 0.25) AS q1, quantile_cont(tenure_months, 0.5) AS median,
         quantile_cont(tenure_months, 0.75) AS q3
  FROM customer_view WHERE tenure_months IS NOT NULL GROUP BY churned
)
SELECT q.churned, q1, median, q3,
       min(CASE WHEN tenure_months >= q1 - 1.5 * (q3 - q1) THEN tenure_months END) AS lower_whisker,
       max(CASE WHEN tenure_months <= q3 + 1.5 * (q3 - q1) THEN tenure_months END) AS upper_whisker,
       count(CASE WHEN tenure_months < q1 - 1.5 * (q3 - q1) OR tenure_months > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM customer_view JOIN q USING (churned) WHERE tenure_months IS NOT NULL
GROUP BY q.churned, q1, median, q3
