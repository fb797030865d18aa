WITH melted AS (
  SELECT d.dimension, d.level, total_charges
  FROM customer_view,
  LATERAL (VALUES ('churned', CAST(churned AS VARCHAR)), ('type', type),
                  ('paperless_billing', paperless_billing), ('payment_method', payment_method),
                  ('internet_service', internet_service), ('gender', gender),
                  ('senior_citizen', CAST(senior_citizen AS VARCHAR)), ('partner', partner),
                  ('dependents', dependents), ('multiple_lines', multiple_lines)) AS d(dimension, level)
)
SELECT dimension, level, count(*) AS customers,
       CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM melted WHERE level IS NOT NULL GROUP BY dimension, level
