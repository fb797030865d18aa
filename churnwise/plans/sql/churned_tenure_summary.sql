SELECT CAST(round_even(avg(tenure_months), 0) AS BIGINT) AS mean_tenure,
       min(tenure_months) AS min_tenure, max(tenure_months) AS max_tenure,
       count(customer_id) AS customers, avg(charge_gap) AS mean_charge_gap
FROM customer_view WHERE churned = 1
