SELECT * REPLACE ('2026-01' AS batch_id) FROM current_circuits
