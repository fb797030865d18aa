SELECT CASE WHEN tenure_months < 0 THEN 'before start'
            WHEN tenure_months < 5 THEN '0-4'
            WHEN tenure_months < 12 THEN '5-11'
            WHEN tenure_months < 24 THEN '12-23'
            WHEN tenure_months < 48 THEN '24-47'
            ELSE '48+' END AS tenure_band,
       count(*) AS customers, CAST(sum(churned) AS BIGINT) AS churned_customers,
       CAST(sum(churned) AS DOUBLE) / count(*) AS churn_rate,
       CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM customer_view WHERE tenure_months IS NOT NULL GROUP BY 1
