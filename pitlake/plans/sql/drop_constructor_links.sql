SELECT * EXCLUDE (url) FROM raw_constructors
