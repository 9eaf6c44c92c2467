SELECT * FROM raw_results WHERE batch_id = (SELECT max(batch_id) FROM raw_results)
