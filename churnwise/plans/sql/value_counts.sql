WITH melted AS (
  SELECT d.dimension, d.level
  FROM customer_view,
  LATERAL (VALUES ('end_date', coalesce(strftime(end_date, '%Y-%m-%d %H:%M:%S'), 'No')),
                  ('online_security', online_security), ('online_backup', online_backup),
                  ('device_protection', device_protection), ('tech_support', tech_support),
                  ('streaming_tv', streaming_tv), ('streaming_movies', streaming_movies)) AS d(dimension, level)
  WHERE d.level IS NOT NULL
)
SELECT dimension AS "column", level AS value, count(*) AS rows,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, level ASC) AS INTEGER) AS rank
FROM melted GROUP BY dimension, level
