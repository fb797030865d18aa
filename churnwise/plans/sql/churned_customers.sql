SELECT * FROM customer_view WHERE churned = 1
