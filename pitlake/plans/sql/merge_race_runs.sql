SELECT season, round, title_case(raceName) AS race_name, date AS race_date, circuitId AS circuit_id, batch_id,
       arg_min(run_at, run_id) OVER (PARTITION BY season, round) AS created_timestamp, run_at AS updated_timestamp
FROM race_versions JOIN batch_runs USING (batch_id)
WHERE season IS NOT NULL AND round IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, round ORDER BY batch_id DESC, run_id DESC) = 1
