SELECT DISTINCT * FROM raw_sprints
