SELECT count(*) AS rows, CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       count(total_charges) AS charges_count, avg(tenure_months) AS mean_tenure
FROM customer_view
