WITH keys AS (
  SELECT customerID FROM contract UNION SELECT customerID FROM internet
  UNION SELECT customerID FROM personal UNION SELECT customerID FROM phone
), parsed AS (
  SELECT customerID, MonthlyCharges AS monthly, strptime(BeginDate, '%Y-%m-%d')::DATE AS begun,
         CASE WHEN regexp_full_match(EndDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(EndDate, '%Y-%m-%d %H:%M:%S') END AS ended,
         CASE WHEN regexp_full_match(TotalCharges, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(TotalCharges AS DOUBLE) ELSE 0.0 END AS total
  FROM (SELECT DISTINCT * FROM contract)
), contracts AS (
  SELECT customerID, count(*) AS contracts, count(*) FILTER (ended IS NULL) AS open_contracts,
         min(begun) AS first_begin, max(ended) AS last_end,
         sum(monthly::DECIMAL(18,2)) FILTER (ended IS NULL) AS open_monthly_charges,
         sum(total::DECIMAL(18,2)) AS total_charges
  FROM parsed GROUP BY customerID
)
SELECT customerID AS customer_id, coalesce(contracts, 0) AS contracts, coalesce(open_contracts, 0) AS open_contracts,
       first_begin, last_end,
       CAST(coalesce(open_monthly_charges, 0) AS DECIMAL(18,2)) AS open_monthly_charges,
       CAST(coalesce(total_charges, 0) AS DECIMAL(18,2)) AS total_charges,
       coalesce(InternetService, 'No') AS internet_service, coalesce(MultipleLines, 'No') AS multiple_lines,
       gender, CAST(SeniorCitizen AS TINYINT) AS senior_citizen
FROM keys
LEFT JOIN contracts USING (customerID)
LEFT JOIN (SELECT DISTINCT customerID, InternetService FROM internet) USING (customerID)
LEFT JOIN (SELECT DISTINCT customerID, MultipleLines FROM phone) USING (customerID)
LEFT JOIN (SELECT DISTINCT customerID, gender, SeniorCitizen FROM personal) USING (customerID)
