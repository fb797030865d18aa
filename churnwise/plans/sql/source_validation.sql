SELECT 'contract' AS source, c."check", c."count" FROM (
  SELECT count(*) AS rows, count(DISTINCT customerID) AS distinct_keys,
         (SELECT count(*) FROM (SELECT customerID FROM contract GROUP BY customerID HAVING count(*) > 1)) AS repeated_keys,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contract)) AS repeated_rows,
         (SELECT count(DISTINCT customerID) FROM contract WHERE customerID NOT IN (SELECT customerID FROM contract)) AS keys_not_in_contract
  FROM contract
) UNPIVOT ("count" FOR "check" IN (rows, distinct_keys, repeated_keys, repeated_rows, keys_not_in_contract)) AS c
UNION ALL
SELECT 'internet' AS source, c."check", c."count" FROM (
  SELECT count(*) AS rows, count(DISTINCT customerID) AS distinct_keys,
         (SELECT count(*) FROM (SELECT customerID FROM internet GROUP BY customerID HAVING count(*) > 1)) AS repeated_keys,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM internet)) AS repeated_rows,
         (SELECT count(DISTINCT customerID) FROM internet WHERE customerID NOT IN (SELECT customerID FROM contract)) AS keys_not_in_contract
  FROM internet
) UNPIVOT ("count" FOR "check" IN (rows, distinct_keys, repeated_keys, repeated_rows, keys_not_in_contract)) AS c
UNION ALL
SELECT 'personal' AS source, c."check", c."count" FROM (
  SELECT count(*) AS rows, count(DISTINCT customerID) AS distinct_keys,
         (SELECT count(*) FROM (SELECT customerID FROM personal GROUP BY customerID HAVING count(*) > 1)) AS repeated_keys,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM personal)) AS repeated_rows,
         (SELECT count(DISTINCT customerID) FROM personal WHERE customerID NOT IN (SELECT customerID FROM contract)) AS keys_not_in_contract
  FROM personal
) UNPIVOT ("count" FOR "check" IN (rows, distinct_keys, repeated_keys, repeated_rows, keys_not_in_contract)) AS c
UNION ALL
SELECT 'phone' AS source, c."check", c."count" FROM (
  SELECT count(*) AS rows, count(DISTINCT customerID) AS distinct_keys,
         (SELECT count(*) FROM (SELECT customerID FROM phone GROUP BY customerID HAVING count(*) > 1)) AS repeated_keys,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM phone)) AS repeated_rows,
         (SELECT count(DISTINCT customerID) FROM phone WHERE customerID NOT IN (SELECT customerID FROM contract)) AS keys_not_in_contract
  FROM phone
) UNPIVOT ("count" FOR "check" IN (rows, distinct_keys, repeated_keys, repeated_rows, keys_not_in_contract)) AS c
UNION ALL
SELECT 'contract' AS source, c."check", c."count" FROM (
  SELECT count(CASE WHEN TotalCharges = ' ' THEN 1 END) AS blank_total_charges,
         count(CASE WHEN TotalCharges IS NOT NULL AND TotalCharges <> ' '
                     AND NOT regexp_full_match(TotalCharges, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN 1 END) AS bad_total_charges,
         count(CASE WHEN TotalCharges IS NULL THEN 1 END) AS null_total_charges,
         count(CASE WHEN EndDate IS NOT NULL AND EndDate <> 'No'
                     AND NOT coalesce(regexp_full_match(EndDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                      AND try_strptime(EndDate, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 1 END) AS bad_end_date,
         count(CASE WHEN NOT coalesce(regexp_full_match(BeginDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                      AND try_strptime(BeginDate, '%Y-%m-%d') IS NOT NULL, false) THEN 1 END) AS bad_begin_date,
         count(CASE WHEN coalesce(regexp_full_match(BeginDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                  AND try_strptime(BeginDate, '%Y-%m-%d') IS NOT NULL, false)
                     AND CAST(try_strptime(BeginDate, '%Y-%m-%d') AS DATE) > DATE '2020-01-31' THEN 1 END) AS begins_after_cutoff
  FROM contract
) UNPIVOT ("count" FOR "check" IN (blank_total_charges, bad_total_charges, null_total_charges, bad_end_date,
                               bad_begin_date, begins_after_cutoff)) AS c
