SELECT churned, count(*) AS rows, avg(charge_gap) AS mean_charge_gap
FROM customer_view GROUP BY churned
