SELECT * FROM driver_versions
WHERE batch_id <= '2025-08' AND driver_id IS NOT NULL
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY driver_id)
