SELECT customer_id, monthly_charges, total_charges, senior_citizen, tenure_months, charge_gap,
       coalesce(CAST(type = 'One year' AS INTEGER), 0) AS type_one_year,
       coalesce(CAST(type = 'Two year' AS INTEGER), 0) AS type_two_year,
       coalesce(CAST(internet_service = 'Fiber optic' AS INTEGER), 0) AS internet_service_fiber_optic,
       coalesce(CAST(internet_service = 'No' AS INTEGER), 0) AS internet_service_no,
       coalesce(CAST(gender = 'Male' AS INTEGER), 0) AS gender_male,
       churned
FROM customer_view
WHERE monthly_charges IS NOT NULL AND total_charges IS NOT NULL AND senior_citizen IS NOT NULL
  AND tenure_months IS NOT NULL AND charge_gap IS NOT NULL
