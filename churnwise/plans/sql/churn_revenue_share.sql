SELECT churned, count(*) AS customers,
       CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       100.0 * CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DOUBLE)
         / nullif(CAST(sum(sum(CAST(total_charges AS DECIMAL(18,2)))) OVER () AS DOUBLE), 0.0) AS revenue_pct
FROM customer_view GROUP BY churned
