SELECT v.* EXCLUDE (race_date), arg_min(run_at, run_id) OVER entry AS created_timestamp, run_at AS updated_timestamp
FROM result_versions v JOIN batch_runs USING (batch_id)
WINDOW entry AS (PARTITION BY season, round, constructor_id, driver_id)
QUALIFY row_number() OVER (entry ORDER BY batch_id DESC, run_id DESC) = 1
