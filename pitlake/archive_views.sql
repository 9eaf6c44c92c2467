-- Views that the queries' DuckDB statements share. Each may use those above it.
-- In DuckDB nulls sort last in both directions, so they are lowest under DESC.

CREATE VIEW circuit_versions AS
SELECT * FROM raw_circuits
WHERE circuitId IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY circuitId, batch_id
    ORDER BY url DESC, circuitName DESC, lat DESC, long DESC, locality DESC, country DESC) = 1;

CREATE VIEW race_versions AS
SELECT * FROM raw_races
QUALIFY row_number() OVER (
    PARTITION BY season, round, batch_id ORDER BY url DESC, raceName DESC, date DESC, circuitId DESC) = 1;

CREATE VIEW driver_versions AS
SELECT driverId AS driver_id, concat_ws(' ', name.givenName, name.familyName) AS driver_name,
       dateOfBirth AS date_of_birth, title_case(d.nationality) AS nationality, batch_id
FROM raw_drivers d
QUALIFY row_number() OVER (
    PARTITION BY driverId, batch_id
    ORDER BY name.givenName DESC, name.familyName DESC, url DESC, dateOfBirth DESC, d.nationality DESC) = 1;

CREATE VIEW keyed_results AS
SELECT * FROM raw_results
WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL;

CREATE VIEW keyed_sprints AS
SELECT * FROM raw_sprints
WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL;

CREATE VIEW result_versions AS
SELECT season, round, constructorId AS constructor_id, driverId AS driver_id, date AS race_date,
       grid AS grid_position, laps AS completed_laps, number AS car_number, points, position AS final_position,
       positionText AS final_position_text, status, batch_id
FROM keyed_results
QUALIFY row_number() OVER (
    PARTITION BY season, round, constructorId, driverId, batch_id
    ORDER BY date DESC, raceName DESC, url DESC, grid DESC, laps DESC, number DESC, points DESC, position DESC,
             positionText DESC, status DESC) = 1;

CREATE VIEW current_circuits AS
SELECT circuitId AS circuit_id, title_case(circuitName) AS circuit_name, lat AS latitude, long AS longitude,
       title_case(locality) AS locality, country, batch_id
FROM circuit_versions
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY circuitId);

CREATE VIEW conformed_races AS
SELECT season, round, title_case(raceName) AS race_name, date AS race_date, circuitId AS circuit_id
FROM race_versions
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY season, round);

CREATE VIEW current_races AS
SELECT * FROM conformed_races WHERE season IS NOT NULL AND round IS NOT NULL;

CREATE VIEW conformed_constructors AS
SELECT constructorId AS constructor_id, name AS constructor_name, title_case(c.nationality) AS nationality, batch_id
FROM raw_constructors c
QUALIFY row_number() OVER (
    PARTITION BY constructorId ORDER BY batch_id DESC, url DESC, name DESC, c.nationality DESC) = 1;

CREATE VIEW conformed_drivers AS
SELECT * FROM driver_versions QUALIFY batch_id = max(batch_id) OVER (PARTITION BY driver_id);

CREATE VIEW current_results AS
SELECT * FROM result_versions
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY season, round, constructor_id, driver_id);

CREATE VIEW conformed_results AS
SELECT date AS race_date, title_case(raceName) AS race_name, round, season, constructorId AS constructor_id,
       driverId AS driver_id, grid AS grid_position, laps AS completed_laps, number AS car_number, points,
       position AS final_position, positionText AS final_position_text, status, batch_id, file_name
FROM (SELECT DISTINCT * EXCLUDE (url) FROM keyed_results);

CREATE VIEW ranked_sprints AS
SELECT *, row_number() OVER (
    PARTITION BY season, round, constructorId, driverId
    ORDER BY batch_id DESC, date DESC, raceName DESC, url DESC, grid DESC, laps DESC, number DESC, points DESC,
             position DESC, positionText DESC, status DESC, file_name DESC) AS place
FROM keyed_sprints;

CREATE VIEW current_sprints AS
SELECT season, round, constructorId AS constructor_id, driverId AS driver_id, real_day(date) AS race_date,
       title_case(raceName) AS race_name, grid AS grid_position, laps AS completed_laps, number AS car_number, points,
       position AS final_position, positionText AS final_position_text, status, batch_id
FROM ranked_sprints
WHERE place = 1;

CREATE VIEW current_sessions AS
SELECT 'RACE' AS session_type, * FROM current_results
UNION ALL
SELECT 'SPRINT', * EXCLUDE (race_name) FROM current_sprints;

CREATE VIEW region_lookup AS
SELECT DISTINCT nationality, region AS nationality_region FROM nationality_regions;

CREATE VIEW session_fact AS
SELECT round, season, constructor_id, driver_id, grid_position, completed_laps, car_number, points, final_position,
       final_position_text, status, session_type, final_position = 1 AS is_win,
       final_position BETWEEN 1 AND 3 AS is_podium, points > 0 AS has_points
FROM (SELECT *, 'RACE' AS session_type FROM conformed_results
      UNION ALL BY NAME
      SELECT *, 'SPRINT' AS session_type FROM current_sprints);

CREATE VIEW teammate_links AS
SELECT DISTINCT a.driverId AS driver_id, b.driverId AS teammate_id
FROM keyed_results a JOIN keyed_results b USING (season, round, constructorId)
WHERE a.driverId <> b.driverId;
