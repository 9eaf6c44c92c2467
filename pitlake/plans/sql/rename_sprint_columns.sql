SELECT date AS race_date, raceName AS race_name, round, season, url, constructorId AS constructor_id,
       driverId AS driver_id, grid AS grid_position, laps AS completed_laps, number AS car_number, points,
       position AS final_position, positionText AS final_position_text, status, batch_id, file_name
FROM raw_sprints
