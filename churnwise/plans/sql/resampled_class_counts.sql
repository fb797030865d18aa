SELECT 'original' AS sampling, churned, count(*) AS rows FROM feature_table GROUP BY churned
UNION ALL
SELECT 'upsampled', churned, CASE WHEN churned = 1 THEN 3 ELSE 1 END * count(*) FROM feature_table GROUP BY churned
UNION ALL
SELECT 'downsampled', churned, CASE WHEN churned = 1 THEN count(*) ELSE CAST(round_even(0.3 * count(*), 0) AS BIGINT) END
FROM feature_table GROUP BY churned
