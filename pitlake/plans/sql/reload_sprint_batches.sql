SELECT * FROM raw_sprints
JOIN (SELECT batch_id, arg_max(run_at, run_id) AS ingestion_timestamp FROM batch_runs GROUP BY ALL) USING (batch_id)
