WITH counts(table_name, bronze_rows, valid_rows, silver_rows) AS (
    SELECT 'circuits', count(*), count(circuitId), (SELECT count(*) FROM current_circuits) FROM raw_circuits
    UNION ALL SELECT 'races', count(*), count(*), (SELECT count(*) FROM conformed_races) FROM raw_races
    UNION ALL SELECT 'constructors', count(*), count(*), (SELECT count(*) FROM conformed_constructors) FROM raw_constructors
    UNION ALL SELECT 'drivers', count(*), count(*), (SELECT count(*) FROM conformed_drivers) FROM raw_drivers
    UNION ALL SELECT 'results', count(*), (SELECT count(*) FROM keyed_results), (SELECT count(*) FROM conformed_results)
    FROM raw_results
    UNION ALL SELECT 'sprints', count(*), (SELECT count(*) FROM keyed_sprints), (SELECT count(*) FROM current_sprints)
    FROM raw_sprints
)
SELECT table_name, bronze_rows, bronze_rows - valid_rows AS null_key_rows, valid_rows - silver_rows AS repeated_rows,
       bronze_rows - silver_rows AS rejected_rows, silver_rows
FROM counts
