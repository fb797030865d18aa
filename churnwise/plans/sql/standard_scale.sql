WITH s AS (
  SELECT avg(monthly_charges) AS m1, coalesce(nullif(stddev_pop(monthly_charges), 0), 1) AS s1,
         avg(total_charges) AS m2, coalesce(nullif(stddev_pop(total_charges), 0), 1) AS s2,
         avg(tenure_months) AS m3, coalesce(nullif(stddev_pop(tenure_months), 0), 1) AS s3,
         avg(charge_gap) AS m4, coalesce(nullif(stddev_pop(charge_gap), 0), 1) AS s4
  FROM feature_table
)
SELECT customer_id, (monthly_charges - m1) / s1 AS monthly_charges, (total_charges - m2) / s2 AS total_charges,
       (tenure_months - m3) / s3 AS tenure_months, (charge_gap - m4) / s4 AS charge_gap
FROM feature_table, s
