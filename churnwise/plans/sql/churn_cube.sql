SELECT type, internet_service, payment_method, gender,
       concat_ws(',', CASE WHEN grouping(type) = 1 THEN 'type' END,
                 CASE WHEN grouping(internet_service) = 1 THEN 'internet_service' END,
                 CASE WHEN grouping(payment_method) = 1 THEN 'payment_method' END,
                 CASE WHEN grouping(gender) = 1 THEN 'gender' END) AS summed_over,
       count(*) AS customers, CAST(sum(churned) AS BIGINT) AS churned_customers,
       sum(churned) / count(*) AS churn_rate,
       CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM customer_view GROUP BY CUBE (type, internet_service, payment_method, gender)
