WITH melted AS (
  SELECT d.dimension, d.level
  FROM customer_view,
  LATERAL (VALUES ('gender', gender), ('senior_citizen', CAST(senior_citizen AS VARCHAR)),
                  ('partner', partner), ('dependents', dependents),
                  ('multiple_lines', multiple_lines)) AS d(dimension, level)
  WHERE d.level IS NOT NULL
)
SELECT dimension, level, count(*) AS rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS pct
FROM melted GROUP BY dimension, level
