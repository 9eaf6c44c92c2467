WITH stages AS (
    SELECT 'bronze' AS stage, 'RACE' AS session_type, season, points FROM raw_results
    UNION ALL SELECT 'bronze', 'SPRINT', season, points FROM raw_sprints
    UNION ALL SELECT 'fact', session_type, season, points FROM session_fact
    UNION ALL SELECT 'current', session_type, season, points FROM current_sessions
)
SELECT session_type, season,
       count(*) FILTER (stage = 'bronze') AS bronze_rows,
       coalesce(sum(points) FILTER (stage = 'bronze'), 0) AS bronze_points,
       count(*) FILTER (stage = 'fact') AS fact_rows,
       coalesce(sum(points) FILTER (stage = 'fact'), 0) AS fact_points,
       count(*) FILTER (stage = 'current') AS current_rows,
       coalesce(sum(points) FILTER (stage = 'current'), 0) AS current_points,
       fact_points - current_points AS excess_points
FROM stages
GROUP BY session_type, season
