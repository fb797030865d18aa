WITH melted AS (
  SELECT d.dimension, d.level, churned, total_charges
  FROM customer_view,
  LATERAL (VALUES ('type', type), ('payment_method', payment_method)) AS d(dimension, level)
  WHERE d.level IS NOT NULL
)
SELECT dimension, level,
       avg(CASE WHEN churned = 0 THEN total_charges END) AS active_mean,
       avg(CASE WHEN churned = 1 THEN total_charges END) AS churned_mean
FROM melted GROUP BY dimension, level
