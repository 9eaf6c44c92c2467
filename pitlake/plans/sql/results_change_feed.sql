WITH paired AS (
    SELECT *, lag(v) OVER (PARTITION BY season, round, constructor_id, driver_id ORDER BY batch_id) AS was
    FROM result_versions v
), compared AS (
    SELECT *, concat_ws(',',
        if(grid_position IS DISTINCT FROM was.grid_position, 'grid', NULL),
        if(completed_laps IS DISTINCT FROM was.completed_laps, 'laps', NULL),
        if(car_number IS DISTINCT FROM was.car_number, 'number', NULL),
        if(points IS DISTINCT FROM was.points, 'points', NULL),
        if(final_position IS DISTINCT FROM was.final_position, 'position', NULL),
        if(final_position_text IS DISTINCT FROM was.final_position_text, 'positionText', NULL),
        if(status IS DISTINCT FROM was.status, 'status', NULL)) AS differing
    FROM paired
)
SELECT season, round, constructor_id, driver_id, batch_id, if(was IS NULL, 'insert', 'update') AS change_type,
       if(was IS NULL, NULL, differing) AS changed_columns, was.final_position AS old_position,
       final_position AS new_position, was.points AS old_points, points AS new_points
FROM compared
WHERE was IS NULL OR differing <> ''
