SELECT 'RACE' AS session_type, season, round, constructorId, driverId FROM raw_results
UNION ALL
SELECT 'SPRINT', season, round, constructorId, driverId FROM raw_sprints
