WITH spans AS (
  SELECT type, begin_date, end_date, strftime(end_date, '%Y-%m') AS ended FROM customer_view WHERE begin_date IS NOT NULL
), months AS (
  SELECT DISTINCT ended AS end_month, last_day(end_date) AS last FROM spans WHERE ended IS NOT NULL
), counts AS (
  SELECT end_month, type, count(*) FILTER (ended = end_month) AS churned_customers,
         count(*) FILTER (ended = end_month OR (begin_date <= last AND (ended IS NULL OR ended > end_month))) AS in_service
  FROM spans CROSS JOIN months GROUP BY end_month, type
)
SELECT *, churned_customers / nullif(in_service, 0) AS churn_rate FROM counts
