WITH newest AS (
    SELECT max(batch_id) AS batch_id FROM (
        SELECT batch_id FROM raw_circuits UNION SELECT batch_id FROM raw_races
        UNION SELECT batch_id FROM raw_constructors UNION SELECT batch_id FROM raw_drivers
        UNION SELECT batch_id FROM raw_results UNION SELECT batch_id FROM raw_sprints)
), runs AS (
    SELECT 1 AS run, batch_id AS missing FROM newest UNION ALL SELECT 2, ''
), session_versions AS (
    SELECT 'RACE' AS session_type, season, round, constructor_id, driver_id, points, batch_id, 0 AS place
    FROM result_versions
    UNION ALL SELECT 'SPRINT', season, round, constructorId, driverId, points, batch_id, place FROM ranked_sprints
), fact AS (
    SELECT * FROM runs JOIN session_versions ON batch_id <> missing
    QUALIFY row_number() OVER (
        PARTITION BY run, session_type, season, round, constructor_id, driver_id ORDER BY batch_id DESC, place) = 1
), races AS (
    SELECT * FROM runs JOIN race_versions ON batch_id <> missing
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY run, season, round)
), located AS (
    SELECT run, season, round, true AS race FROM races
    SEMI JOIN raw_circuits c ON c.circuitId = races.circuitId AND c.batch_id <> missing
), people AS (
    SELECT DISTINCT run, driverId AS driver_id, true AS person FROM runs JOIN raw_drivers ON batch_id <> missing
), teams AS (
    SELECT DISTINCT run, constructorId AS constructor_id, true AS team
    FROM runs JOIN raw_constructors ON batch_id <> missing
)
SELECT run, season, session_type, count(*) AS entries, sum(coalesce(points, 0)::DOUBLE) AS total_points,
       count(race) AS with_race, count(person) AS with_driver, count(team) AS with_constructor
FROM fact
LEFT JOIN located USING (run, season, round)
LEFT JOIN people USING (run, driver_id)
LEFT JOIN teams USING (run, constructor_id)
GROUP BY ALL
