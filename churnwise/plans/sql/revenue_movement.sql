WITH runs AS (
  SELECT customerID AS customer_id, begin_date, CAST(end_date AS DATE) AS stop,
         coalesce(CAST(MonthlyCharges AS DECIMAL(18, 2)), 0) AS charge
  FROM (SELECT DISTINCT * FROM contract) c,
       LATERAL (SELECT CAST(try_strptime(BeginDate, '%Y-%m-%d') AS DATE) AS begin_date,
                       CASE WHEN regexp_full_match(EndDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(EndDate, '%Y-%m-%d %H:%M:%S') END AS end_date)
), ends AS (
  SELECT last_day(CAST(m AS DATE)) AS day
  FROM (SELECT unnest(generate_series(date_trunc('month', min(begin_date)), DATE '2020-01-01', INTERVAL 1 MONTH)) AS m FROM runs)
), served AS (
  SELECT day, customer_id, sum(charge) AS revenue
  FROM ends JOIN runs ON begin_date <= day AND (stop IS NULL OR stop > day) GROUP BY ALL
), firsts AS (SELECT customer_id, min(day) AS first FROM served GROUP BY ALL),
both_ends AS (
  SELECT coalesce(n.day, last_day(o.day + 1)) AS day, coalesce(n.customer_id, o.customer_id) AS customer_id,
         o.revenue AS old, n.revenue AS new
  FROM served n FULL JOIN served o ON n.customer_id = o.customer_id AND n.day = last_day(o.day + 1)
)
SELECT strftime(e.day, '%Y-%m') AS month,
       count(old) AS opening_customers, count(*) FILTER (old IS NULL AND first = e.day) AS joined_customers,
       count(*) FILTER (old IS NULL AND first < e.day) AS returned_customers,
       count(*) FILTER (new IS NULL AND old IS NOT NULL) AS left_customers, count(new) AS closing_customers,
       CAST(coalesce(sum(old), 0) AS DECIMAL(18, 2)) AS opening_revenue,
       CAST(coalesce(sum(new) FILTER (old IS NULL AND first = e.day), 0) AS DECIMAL(18, 2)) AS joined_revenue,
       CAST(coalesce(sum(new) FILTER (old IS NULL AND first < e.day), 0) AS DECIMAL(18, 2)) AS returned_revenue,
       CAST(coalesce(sum(new - old) FILTER (new > old), 0) AS DECIMAL(18, 2)) AS raised_revenue,
       CAST(coalesce(sum(old - new) FILTER (new < old), 0) AS DECIMAL(18, 2)) AS lowered_revenue,
       CAST(coalesce(sum(old) FILTER (new IS NULL), 0) AS DECIMAL(18, 2)) AS left_revenue,
       CAST(coalesce(sum(new), 0) AS DECIMAL(18, 2)) AS closing_revenue
FROM ends e LEFT JOIN both_ends b ON b.day = e.day LEFT JOIN firsts USING (customer_id)
GROUP BY e.day
