SELECT season, round, constructor_id, driver_id, final_position, points, final_position = 1 AS is_win,
       final_position BETWEEN 1 AND 3 AS is_podium, points > 0 AS has_points, constructor_name, nationality_region
FROM (SELECT DISTINCT season, round, constructorId AS constructor_id, driverId AS driver_id,
                      position AS final_position, points
      FROM keyed_results)
LEFT JOIN conformed_constructors USING (constructor_id)
LEFT JOIN region_lookup USING (nationality)
