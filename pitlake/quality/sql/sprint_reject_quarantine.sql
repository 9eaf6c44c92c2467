WITH rejected AS (
    SELECT *, 'null_key' AS reason FROM (FROM raw_sprints EXCEPT ALL FROM keyed_sprints)
    UNION ALL
    SELECT r.* EXCLUDE (place),
           CASE WHEN (r.date, r.raceName, r.grid, r.laps, r.number, r.points, r.position, r.positionText, r.status)
                IS NOT DISTINCT FROM
                     (s.date, s.raceName, s.grid, s.laps, s.number, s.points, s.position, s.positionText, s.status)
                THEN 'repeat'
                WHEN r.batch_id < s.batch_id THEN 'superseded'
                ELSE 'conflict' END
    FROM ranked_sprints r JOIN ranked_sprints s USING (season, round, constructorId, driverId)
    WHERE r.place > 1 AND s.place = 1
)
SELECT season, round, constructorId AS constructor_id, driverId AS driver_id, position AS final_position, points,
       batch_id, file_name, reason
FROM rejected
