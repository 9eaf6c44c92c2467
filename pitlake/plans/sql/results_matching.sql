SELECT * FROM raw_results WHERE points > 0 AND grid > position
