-- A run inserts or updates a circuit unless an earlier run brought a newer batch of it.
SELECT circuitId AS circuit_id, title_case(circuitName) AS circuit_name, lat AS latitude, long AS longitude,
       title_case(locality) AS locality, country, batch_id,
       arg_min(run_at, run_id) OVER (PARTITION BY circuitId) AS created_timestamp, run_at AS updated_timestamp
FROM circuit_versions JOIN batch_runs USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY batch_id DESC, run_id DESC) = 1
