WITH marked AS (
    SELECT *, batch_id = (SELECT max(batch_id) FROM raw_sprints) AS is_new FROM ranked_sprints
)
SELECT season, round, constructorId AS constructor_id, driverId AS driver_id, grid AS grid_position,
       laps AS completed_laps, number AS car_number, points, position AS final_position,
       positionText AS final_position_text, status, batch_id, if(is_new, 1, -1)::BIGINT AS change
FROM marked
QUALIFY bool_or(is_new) OVER (PARTITION BY season, round, constructorId, driverId)
    AND place = min(place) OVER (PARTITION BY season, round, constructorId, driverId, is_new)
