SELECT type, churned, count(*) AS customers, avg(tenure_months) AS mean_tenure,
       min(tenure_months) AS min_tenure, max(tenure_months) AS max_tenure
FROM customer_view GROUP BY type, churned
