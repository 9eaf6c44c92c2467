WITH uses AS (
    SELECT 'drivers' AS parent_table, driverId AS parent_id, batch_id FROM raw_results
    UNION ALL
    SELECT 'constructors', constructorId, batch_id FROM raw_results
), deliveries AS (
    SELECT 'drivers' AS parent_table, driverId AS parent_id, min(batch_id) AS first_delivered_batch
    FROM raw_drivers GROUP BY ALL
    UNION ALL
    SELECT 'constructors', constructorId, min(batch_id) FROM raw_constructors GROUP BY ALL
)
SELECT parent_table, parent_id, min(batch_id) AS first_used_batch, first_delivered_batch,
       count(*) FILTER (coalesce(batch_id < first_delivered_batch, true)) AS early_rows
FROM uses LEFT JOIN deliveries USING (parent_table, parent_id)
WHERE parent_id IS NOT NULL
GROUP BY ALL
HAVING early_rows > 0
