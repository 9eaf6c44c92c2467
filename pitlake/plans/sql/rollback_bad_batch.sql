WITH repaired AS (
    SELECT * FROM result_versions WHERE batch_id <> '2025-06'
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY season, round, constructor_id, driver_id)
)
SELECT season, round, constructor_id, driver_id, if(r.batch_id IS NULL, 'deleted', 'restored') AS action,
       w.final_position AS withdrawn_position, w.points AS withdrawn_points, r.batch_id, r.final_position, r.points
FROM current_results w LEFT JOIN repaired r USING (season, round, constructor_id, driver_id)
WHERE w.batch_id = '2025-06'
