SELECT * FROM customer_view
ORDER BY customer_id COLLATE "binary" NULLS FIRST, begin_date NULLS FIRST, end_date NULLS FIRST, type COLLATE "binary" NULLS FIRST,
         paperless_billing COLLATE "binary" NULLS FIRST, payment_method COLLATE "binary" NULLS FIRST, monthly_charges NULLS FIRST,
         total_charges NULLS FIRST, internet_service COLLATE "binary" NULLS FIRST, online_security COLLATE "binary" NULLS FIRST,
         online_backup COLLATE "binary" NULLS FIRST, device_protection COLLATE "binary" NULLS FIRST, tech_support COLLATE "binary" NULLS FIRST,
         streaming_tv COLLATE "binary" NULLS FIRST, streaming_movies COLLATE "binary" NULLS FIRST, gender COLLATE "binary" NULLS FIRST,
         senior_citizen NULLS FIRST, partner COLLATE "binary" NULLS FIRST, dependents COLLATE "binary" NULLS FIRST,
         multiple_lines COLLATE "binary" NULLS FIRST, churned NULLS FIRST, effective_end NULLS FIRST, tenure_months NULLS FIRST,
         charge_gap NULLS FIRST
LIMIT 5
