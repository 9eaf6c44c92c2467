SELECT date_trunc('week', date)::DATE AS week_start, count(*) AS received_rows,
       count(*) FILTER (season IS NULL OR round IS NULL OR constructorId IS NULL OR driverId IS NULL) AS null_key_rows,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch, null_key_rows * 50 > received_rows AS alert
FROM raw_results
GROUP BY week_start
