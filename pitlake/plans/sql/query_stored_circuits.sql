SELECT * FROM raw_circuits
