WITH totals AS (
    SELECT season, constructor_id, coalesce(sum(points), 0) AS total_points, count(DISTINCT driver_id) AS drivers,
           count(*) FILTER (session_type = 'RACE' AND final_position = 1) AS wins
    FROM current_sessions GROUP BY ALL
), one_twos AS (
    SELECT season, constructor_id, count(*) AS finishes
    FROM (SELECT season, constructor_id, round FROM current_results WHERE final_position = 1
          INTERSECT
          SELECT season, constructor_id, round FROM current_results WHERE final_position = 2)
    GROUP BY ALL
)
SELECT season, constructor_id, constructor_name, total_points, drivers, wins, coalesce(finishes, 0) AS one_two_finishes,
       total_points / nullif(sum(total_points) OVER (PARTITION BY season), 0) AS points_share,
       rank() OVER (PARTITION BY season ORDER BY total_points DESC, wins DESC) AS standing
FROM totals LEFT JOIN one_twos USING (season, constructor_id) LEFT JOIN conformed_constructors USING (constructor_id)
