WITH t AS (
  SELECT 'all' AS population, tenure_months FROM customer_view WHERE tenure_months IS NOT NULL
  UNION ALL
  SELECT 'churned', tenure_months FROM customer_view WHERE tenure_months IS NOT NULL AND churned = 1
), r AS (
  SELECT population,
         CASE WHEN min(tenure_months) = max(tenure_months) THEN min(tenure_months) - 0.5 ELSE CAST(min(tenure_months) AS DOUBLE) END AS lo,
         CASE WHEN min(tenure_months) = max(tenure_months) THEN max(tenure_months) + 0.5 ELSE CAST(max(tenure_months) AS DOUBLE) END AS hi
  FROM t GROUP BY population
), c AS (
  SELECT t.population, CAST(least(floor((tenure_months - lo) * 25 / (hi - lo)) + 1, 25) AS INTEGER) AS bin, count(*) AS rows
  FROM t JOIN r USING (population) GROUP BY 1, 2
)
SELECT r.population, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * ((hi - lo) / 25) AS lower,
       lo + b.bin * ((hi - lo) / 25) AS upper, coalesce(c.rows, 0) AS rows
FROM r CROSS JOIN range(1, 26) AS b(bin)
LEFT JOIN c ON c.population = r.population AND c.bin = b.bin
