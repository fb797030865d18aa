SELECT count(*) AS rows,
       count(CASE WHEN churned = coalesce(CAST(type = 'Month-to-month' AS INTEGER), 0) THEN 1 END) AS correct,
       count(CASE WHEN churned = coalesce(CAST(type = 'Month-to-month' AS INTEGER), 0) THEN 1 END) / nullif(count(*), 0) AS accuracy
FROM customer_view
