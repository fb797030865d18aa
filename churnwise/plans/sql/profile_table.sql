SELECT 'contract' AS source, 'customerID' AS "column", 1 AS position, 'string' AS type, count(customerID) AS non_null, count(*) AS rows FROM contract
UNION ALL
SELECT 'contract' AS source, 'BeginDate' AS "column", 2 AS position, 'string' AS type, count(BeginDate) AS non_null, count(*) AS rows FROM contract
UNION ALL
SELECT 'contract' AS source, 'EndDate' AS "column", 3 AS position, 'string' AS type, count(EndDate) AS non_null, count(*) AS rows FROM contract
UNION ALL
SELECT 'contract' AS source, 'Type' AS "column", 4 AS position, 'string' AS type, count(Type) AS non_null, count(*) AS rows FROM contract
UNION ALL
SELECT 'contract' AS source, 'PaperlessBilling' AS "column", 5 AS position, 'string' AS type, count(PaperlessBilling) AS non_null, count(*) AS rows FROM contract
UNION ALL
SELECT 'contract' AS source, 'PaymentMethod' AS "column", 6 AS position, 'string' AS type, count(PaymentMethod) AS non_null, count(*) AS rows FROM contract
UNION ALL
SELECT 'contract' AS source, 'MonthlyCharges' AS "column", 7 AS position, 'double' AS type, count(MonthlyCharges) AS non_null, count(*) AS rows FROM contract
UNION ALL
SELECT 'contract' AS source, 'TotalCharges' AS "column", 8 AS position, 'string' AS type, count(TotalCharges) AS non_null, count(*) AS rows FROM contract
UNION ALL
SELECT 'internet' AS source, 'customerID' AS "column", 1 AS position, 'string' AS type, count(customerID) AS non_null, count(*) AS rows FROM internet
UNION ALL
SELECT 'internet' AS source, 'InternetService' AS "column", 2 AS position, 'string' AS type, count(InternetService) AS non_null, count(*) AS rows FROM internet
UNION ALL
SELECT 'internet' AS source, 'OnlineSecurity' AS "column", 3 AS position, 'string' AS type, count(OnlineSecurity) AS non_null, count(*) AS rows FROM internet
UNION ALL
SELECT 'internet' AS source, 'OnlineBackup' AS "column", 4 AS position, 'string' AS type, count(OnlineBackup) AS non_null, count(*) AS rows FROM internet
UNION ALL
SELECT 'internet' AS source, 'DeviceProtection' AS "column", 5 AS position, 'string' AS type, count(DeviceProtection) AS non_null, count(*) AS rows FROM internet
UNION ALL
SELECT 'internet' AS source, 'TechSupport' AS "column", 6 AS position, 'string' AS type, count(TechSupport) AS non_null, count(*) AS rows FROM internet
UNION ALL
SELECT 'internet' AS source, 'StreamingTV' AS "column", 7 AS position, 'string' AS type, count(StreamingTV) AS non_null, count(*) AS rows FROM internet
UNION ALL
SELECT 'internet' AS source, 'StreamingMovies' AS "column", 8 AS position, 'string' AS type, count(StreamingMovies) AS non_null, count(*) AS rows FROM internet
UNION ALL
SELECT 'personal' AS source, 'customerID' AS "column", 1 AS position, 'string' AS type, count(customerID) AS non_null, count(*) AS rows FROM personal
UNION ALL
SELECT 'personal' AS source, 'gender' AS "column", 2 AS position, 'string' AS type, count(gender) AS non_null, count(*) AS rows FROM personal
UNION ALL
SELECT 'personal' AS source, 'SeniorCitizen' AS "column", 3 AS position, 'bigint' AS type, count(SeniorCitizen) AS non_null, count(*) AS rows FROM personal
UNION ALL
SELECT 'personal' AS source, 'Partner' AS "column", 4 AS position, 'string' AS type, count(Partner) AS non_null, count(*) AS rows FROM personal
UNION ALL
SELECT 'personal' AS source, 'Dependents' AS "column", 5 AS position, 'string' AS type, count(Dependents) AS non_null, count(*) AS rows FROM personal
UNION ALL
SELECT 'phone' AS source, 'customerID' AS "column", 1 AS position, 'string' AS type, count(customerID) AS non_null, count(*) AS rows FROM phone
UNION ALL
SELECT 'phone' AS source, 'MultipleLines' AS "column", 2 AS position, 'string' AS type, count(MultipleLines) AS non_null, count(*) AS rows FROM phone
UNION ALL
SELECT 'customer_view' AS source, 'customer_id' AS "column", 1 AS position, 'string' AS type, count(customer_id) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'begin_date' AS "column", 2 AS position, 'date' AS type, count(begin_date) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'end_date' AS "column", 3 AS position, 'timestamp_ntz' AS type, count(end_date) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'type' AS "column", 4 AS position, 'string' AS type, count(type) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'paperless_billing' AS "column", 5 AS position, 'string' AS type, count(paperless_billing) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'payment_method' AS "column", 6 AS position, 'string' AS type, count(payment_method) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'monthly_charges' AS "column", 7 AS position, 'double' AS type, count(monthly_charges) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'total_charges' AS "column", 8 AS position, 'double' AS type, count(total_charges) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'internet_service' AS "column", 9 AS position, 'string' AS type, count(internet_service) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'online_security' AS "column", 10 AS position, 'string' AS type, count(online_security) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'online_backup' AS "column", 11 AS position, 'string' AS type, count(online_backup) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'device_protection' AS "column", 12 AS position, 'string' AS type, count(device_protection) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'tech_support' AS "column", 13 AS position, 'string' AS type, count(tech_support) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'streaming_tv' AS "column", 14 AS position, 'string' AS type, count(streaming_tv) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'streaming_movies' AS "column", 15 AS position, 'string' AS type, count(streaming_movies) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'gender' AS "column", 16 AS position, 'string' AS type, count(gender) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'senior_citizen' AS "column", 17 AS position, 'tinyint' AS type, count(senior_citizen) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'partner' AS "column", 18 AS position, 'string' AS type, count(partner) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'dependents' AS "column", 19 AS position, 'string' AS type, count(dependents) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'multiple_lines' AS "column", 20 AS position, 'string' AS type, count(multiple_lines) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'churned' AS "column", 21 AS position, 'int' AS type, count(churned) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'effective_end' AS "column", 22 AS position, 'timestamp_ntz' AS type, count(effective_end) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'tenure_months' AS "column", 23 AS position, 'bigint' AS type, count(tenure_months) AS non_null, count(*) AS rows FROM customer_view
UNION ALL
SELECT 'customer_view' AS source, 'charge_gap' AS "column", 24 AS position, 'double' AS type, count(charge_gap) AS non_null, count(*) AS rows FROM customer_view
