SELECT session_type, season, round, constructor_id, driver_id, points, final_position, r.race_name, r.race_date,
       circuit_name, country, driver_name, d.nationality_region AS driver_region, constructor_name,
       c.nationality_region AS constructor_region
FROM current_sessions
LEFT JOIN (SELECT * FROM current_races JOIN current_circuits USING (circuit_id)) r USING (season, round)
LEFT JOIN (SELECT * FROM conformed_drivers LEFT JOIN region_lookup USING (nationality)) d USING (driver_id)
LEFT JOIN (SELECT * FROM conformed_constructors LEFT JOIN region_lookup USING (nationality)) c USING (constructor_id)
