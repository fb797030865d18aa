SELECT count(DISTINCT customer_id) AS customers FROM customer_view
