SELECT strftime(end_date, '%Y-%m') AS end_month, count(*) AS customers,
       CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       avg(tenure_months) AS mean_tenure
FROM customer_view WHERE churned = 1 GROUP BY 1
