SELECT DISTINCT coalesce(strftime(end_date, '%Y-%m-%d %H:%M:%S'), 'No') AS end_date FROM customer_view
