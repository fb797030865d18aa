WITH rows AS (
  SELECT *, avg(churned) OVER (PARTITION BY type, internet_service, floor(tenure_months / 12.0)) AS expected
  FROM customer_view WHERE begin_date IS NOT NULL AND internet_service <> 'No'
), addons AS (
  SELECT unnest([{'i': 0, 'n': 'online_security'}, {'i': 1, 'n': 'online_backup'}, {'i': 2, 'n': 'device_protection'},
                 {'i': 3, 'n': 'tech_support'}, {'i': 4, 'n': 'streaming_tv'}, {'i': 5, 'n': 'streaming_movies'}]) AS a
), sets AS (
  SELECT s, string_agg(a.n, '+' ORDER BY a.i) AS bundle, CAST(count(*) AS INT) AS size
  FROM range(1, 64) t(s), addons WHERE (s >> a.i) & 1 = 1 GROUP BY s
), owned AS (
  SELECT churned, expected, coalesce(online_security = 'Yes', false)::INT + 2 * coalesce(online_backup = 'Yes', false)::INT
         + 4 * coalesce(device_protection = 'Yes', false)::INT + 8 * coalesce(tech_support = 'Yes', false)::INT
         + 16 * coalesce(streaming_tv = 'Yes', false)::INT + 32 * coalesce(streaming_movies = 'Yes', false)::INT AS o FROM rows
)
SELECT bundle, size, count(*) AS customers, sum(churned) AS churned_customers, avg(churned) AS churn_rate, avg(expected) AS expected_rate
FROM sets JOIN owned ON o & s = s GROUP BY bundle, size
