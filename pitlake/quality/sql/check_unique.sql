WITH per_key AS (
    SELECT 'circuits' AS table_name, circuitId AS circuit_id, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
           count(DISTINCT (circuitName, lat, long, locality, country)) AS versions
    FROM raw_circuits GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'races' AS table_name, season, round, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
           count(DISTINCT (raceName, date, circuitId)) AS versions
    FROM raw_races GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'constructors' AS table_name, constructorId AS constructor_id, count(*) AS row_count,
           count(DISTINCT batch_id) AS batches, count(DISTINCT (name, nationality)) AS versions
    FROM raw_constructors GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'drivers' AS table_name, driverId AS driver_id, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
           count(DISTINCT (name, dateOfBirth, nationality)) AS versions
    FROM raw_drivers GROUP BY ALL
    UNION ALL BY NAME
    SELECT table_name, season, round, constructorId AS constructor_id, driverId AS driver_id, count(*) AS row_count,
           count(DISTINCT batch_id) AS batches,
           count(DISTINCT (date, raceName, grid, laps, number, points, position, positionText, status)) AS versions
    FROM (SELECT 'results' AS table_name, * FROM raw_results UNION ALL SELECT 'sprints', * FROM raw_sprints)
    GROUP BY ALL
)
SELECT table_name, season, round, constructor_id, driver_id, circuit_id, row_count, batches, versions
FROM per_key
WHERE row_count > 1
