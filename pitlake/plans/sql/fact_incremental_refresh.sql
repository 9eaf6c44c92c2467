WITH newest AS (
    SELECT max(batch_id) FROM (SELECT batch_id FROM raw_results UNION SELECT batch_id FROM raw_sprints)
), older AS (
    SELECT season, 'RACE' AS session_type, points FROM result_versions WHERE batch_id < (FROM newest)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY season, round, constructor_id, driver_id)
    UNION ALL
    SELECT season, 'SPRINT', points FROM ranked_sprints WHERE batch_id < (FROM newest)
    QUALIFY place = min(place) OVER (PARTITION BY season, round, constructorId, driverId)
), stored AS (
    SELECT season, session_type, count(*) AS entries, sum(points) AS points FROM older GROUP BY ALL
), rebuilt AS (
    SELECT season, session_type, count(*) AS entries, sum(points) AS points, count(*) FILTER (final_position = 1) AS wins
    FROM current_sessions GROUP BY ALL
)
SELECT season, session_type, coalesce(stored.entries, 0) AS rows_before, rebuilt.entries AS rows_after,
       coalesce(stored.points, 0) AS points_before, coalesce(rebuilt.points, 0) AS points_after, wins AS wins_after,
       season IN (SELECT season FROM current_sessions WHERE batch_id = (FROM newest)) AS refreshed
FROM rebuilt LEFT JOIN stored USING (season, session_type)
