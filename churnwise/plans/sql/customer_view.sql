SELECT customer_id, begin_date, end_date, type, paperless_billing, payment_method, monthly_charges,
       total_charges, internet_service, online_security, online_backup, device_protection,
       tech_support, streaming_tv, streaming_movies, gender, senior_citizen, partner, dependents,
       multiple_lines, churned, effective_end, tenure_months,
       monthly_charges * tenure_months - total_charges AS charge_gap
FROM (
  SELECT *,
         CAST(round_even(date_diff('second', CAST(begin_date AS TIMESTAMP), effective_end) / 2592000.0, 0) AS BIGINT) AS tenure_months
  FROM (
    SELECT *,
           CAST(end_date IS NOT NULL AS INTEGER) AS churned,
           coalesce(end_date, TIMESTAMP '2020-01-31 00:00:00') AS effective_end
    FROM (
      SELECT customerID AS customer_id,
             CASE WHEN BeginDate IS NULL THEN NULL
                  WHEN regexp_full_match(BeginDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                       AND try_strptime(BeginDate, '%Y-%m-%d') IS NOT NULL
                  THEN CAST(strptime(BeginDate, '%Y-%m-%d') AS DATE)
                  ELSE CAST(error('unparseable BeginDate: ' || BeginDate) AS DATE) END AS begin_date,
             CASE WHEN regexp_full_match(EndDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(EndDate, '%Y-%m-%d %H:%M:%S') END AS end_date,
             Type AS type, PaperlessBilling AS paperless_billing, PaymentMethod AS payment_method,
             MonthlyCharges AS monthly_charges,
             CASE WHEN regexp_full_match(TotalCharges, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                  THEN TRY_CAST(TotalCharges AS DOUBLE) ELSE 0.0 END AS total_charges,
             coalesce(InternetService, 'No') AS internet_service,
             coalesce(OnlineSecurity, 'No') AS online_security,
             coalesce(OnlineBackup, 'No') AS online_backup,
             coalesce(DeviceProtection, 'No') AS device_protection,
             coalesce(TechSupport, 'No') AS tech_support,
             coalesce(StreamingTV, 'No') AS streaming_tv,
             coalesce(StreamingMovies, 'No') AS streaming_movies,
             gender, CAST(SeniorCitizen AS TINYINT) AS senior_citizen,
             Partner AS partner, Dependents AS dependents,
             coalesce(MultipleLines, 'No') AS multiple_lines
      FROM consolidated
    )
  )
)
