SELECT *, (SELECT arg_max(run_at, run_id) FROM batch_runs) AS created_timestamp,
       (SELECT arg_max(run_at, run_id) FROM batch_runs) AS updated_timestamp
FROM current_circuits
