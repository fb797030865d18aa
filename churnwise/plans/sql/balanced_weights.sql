SELECT customer_id, churned,
       CAST(count(*) OVER () AS DOUBLE) / (2 * count(*) OVER (PARTITION BY churned)) AS weight
FROM feature_table
