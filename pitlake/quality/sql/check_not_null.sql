WITH filled AS (
    SELECT 'circuits' AS table_name, ['circuitId'] AS key_columns, count(*) AS row_count, count(COLUMNS(*))
    FROM raw_circuits
    UNION ALL BY NAME
    SELECT 'races' AS table_name, ['season', 'round'] AS key_columns, count(*) AS row_count, count(COLUMNS(*))
    FROM raw_races
    UNION ALL BY NAME
    SELECT 'constructors' AS table_name, ['constructorId'] AS key_columns, count(*) AS row_count, count(COLUMNS(*))
    FROM raw_constructors
    UNION ALL BY NAME
    SELECT 'drivers' AS table_name, ['driverId'] AS key_columns, count(*) AS row_count, count(COLUMNS(*)),
           count(name.givenName) AS "name.givenName", count(name.familyName) AS "name.familyName"
    FROM raw_drivers
    UNION ALL BY NAME
    SELECT 'results' AS table_name, ['season', 'round', 'constructorId', 'driverId'] AS key_columns,
           count(*) AS row_count, count(COLUMNS(*))
    FROM raw_results
    UNION ALL BY NAME
    SELECT 'sprints' AS table_name, ['season', 'round', 'constructorId', 'driverId'] AS key_columns,
           count(*) AS row_count, count(COLUMNS(*))
    FROM raw_sprints
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count,
       list_contains(key_columns, column_name) AS is_key, NOT is_key OR null_count = 0 AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, key_columns, row_count, batch_id, file_name))
      INTO NAME column_name VALUE filled_count)
