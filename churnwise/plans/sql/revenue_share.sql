WITH melted AS (
  SELECT d.dimension, d.level, total_charges
  FROM customer_view,
  LATERAL (VALUES ('churned', CAST(churned AS VARCHAR)), ('type', type),
                  ('paperless_billing', paperless_billing), ('payment_method', payment_method),
                  ('internet_service', internet_service), ('gender', gender)) AS d(dimension, level)
), total AS (SELECT sum(CAST(total_charges AS DECIMAL(18,2))) AS t FROM customer_view)
SELECT dimension, level,
       100.0 * CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DOUBLE)
         / nullif(CAST((SELECT t FROM total) AS DOUBLE), 0.0) AS revenue_pct
FROM melted WHERE level IS NOT NULL GROUP BY dimension, level
