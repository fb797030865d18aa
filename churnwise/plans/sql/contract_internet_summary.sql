SELECT type, internet_service, count(*) AS customers, CAST(sum(churned) AS BIGINT) AS churned_customers,
       CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       avg(tenure_months) AS mean_tenure
FROM customer_view GROUP BY type, internet_service
