WITH runs AS (
  SELECT row_number() OVER () AS id, customerID AS customer_id, begin_date AS first_day,
         least(coalesce(CAST(end_date AS DATE), DATE '2020-02-01'), DATE '2020-02-01') AS stop
  FROM (SELECT DISTINCT * FROM contract) c,
       LATERAL (SELECT CAST(try_strptime(BeginDate, '%Y-%m-%d') AS DATE) AS begin_date,
                       CASE WHEN regexp_full_match(EndDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(EndDate, '%Y-%m-%d %H:%M:%S') END AS end_date)
), valid AS (SELECT * FROM runs WHERE first_day < stop),
pairs AS (
  SELECT a.customer_id, count(*) AS overlapping_pairs
  FROM valid a JOIN valid b ON a.customer_id = b.customer_id AND a.id < b.id AND a.first_day < b.stop AND b.first_day < a.stop
  GROUP BY ALL
), days AS (
  SELECT customer_id, day, count(*) AS running
  FROM (SELECT customer_id, unnest(generate_series(first_day, stop - 1, INTERVAL 1 DAY)) AS day FROM valid) GROUP BY ALL
)
SELECT customer_id, (SELECT count(*) FROM valid v WHERE v.customer_id = d.customer_id) AS contracts,
       any_value(overlapping_pairs) AS overlapping_pairs, max(running) AS most_at_once,
       CAST(min(day) AS DATE) AS first_day, CAST(max(day) AS DATE) AS last_day, count(*) AS overlap_days
FROM days d JOIN pairs USING (customer_id) WHERE running >= 2 GROUP BY customer_id
