WITH p AS (SELECT type, least(greatest(avg(churned), 1e-15), 1 - 1e-15) AS p FROM customer_view GROUP BY type)
SELECT count(*) AS rows, -avg(churned * ln(p.p) + (1 - churned) * ln(1 - p.p)) AS log_loss
FROM customer_view v JOIN p ON v.type IS NOT DISTINCT FROM p.type
