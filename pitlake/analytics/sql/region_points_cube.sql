SELECT grouping(season, session_type, nationality_region)::INTEGER AS total_level, season, session_type,
       nationality_region, count(*) AS entries, count(DISTINCT driver_id) AS drivers,
       count(*) FILTER (final_position = 1) AS wins, coalesce(sum(points), 0) AS total_points
FROM current_sessions LEFT JOIN conformed_drivers USING (driver_id) LEFT JOIN region_lookup USING (nationality)
GROUP BY CUBE (season, session_type, nationality_region)
HAVING count(*) > 0
