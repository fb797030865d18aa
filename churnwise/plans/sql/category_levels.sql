WITH melted AS (
  SELECT DISTINCT d.dimension, d.level
  FROM customer_view,
  LATERAL (VALUES ('type', type), ('paperless_billing', paperless_billing), ('payment_method', payment_method),
                  ('internet_service', internet_service), ('online_security', online_security),
                  ('online_backup', online_backup), ('device_protection', device_protection),
                  ('tech_support', tech_support), ('streaming_tv', streaming_tv),
                  ('streaming_movies', streaming_movies), ('gender', gender), ('partner', partner),
                  ('dependents', dependents), ('multiple_lines', multiple_lines)) AS d(dimension, level)
  WHERE d.level IS NOT NULL
  UNION
  SELECT c, 'No' FROM (VALUES ('internet_service'), ('online_security'), ('online_backup'),
                              ('device_protection'), ('tech_support'), ('streaming_tv'),
                              ('streaming_movies'), ('multiple_lines')) AS f(c)
)
SELECT dimension AS "column", level,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY level COLLATE "binary") - 1 AS INTEGER) AS code
FROM melted
