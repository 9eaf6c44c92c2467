WITH totals AS (
    SELECT season, driver_id, coalesce(sum(points), 0) AS total_points,
           count(*) FILTER (session_type = 'RACE') AS race_entries,
           count(*) FILTER (session_type = 'RACE' AND final_position = 1) AS wins,
           count(*) FILTER (session_type = 'RACE' AND final_position BETWEEN 1 AND 3) AS podiums
    FROM current_sessions GROUP BY ALL
)
SELECT season, driver_id, driver_name, total_points, race_entries, wins, podiums,
       rank() OVER (PARTITION BY season ORDER BY total_points DESC, wins DESC) AS standing
FROM totals LEFT JOIN conformed_drivers USING (driver_id)
