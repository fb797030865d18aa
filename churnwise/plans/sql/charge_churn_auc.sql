WITH s AS (
  SELECT monthly_charges AS score, sum(CASE WHEN churned = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
         sum(CASE WHEN churned = 1 THEN 0 ELSE 1 END)::DOUBLE AS neg
  FROM customer_view WHERE monthly_charges IS NOT NULL GROUP BY 1
), c AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM c
