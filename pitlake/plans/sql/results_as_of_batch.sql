SELECT * EXCLUDE (race_date) FROM result_versions
WHERE batch_id <= '2025-08'
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY season, round, constructor_id, driver_id)
