WITH p AS (SELECT type, avg(churned) AS p FROM customer_view GROUP BY type)
SELECT count(*) AS rows, avg((churned - p.p) * (churned - p.p)) AS mse
FROM customer_view v JOIN p ON v.type IS NOT DISTINCT FROM p.type
