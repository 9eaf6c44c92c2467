WITH running AS (
    SELECT season, round, driver_id, coalesce(sum(points), 0) AS round_points,
           sum(round_points) OVER (PARTITION BY season, driver_id ORDER BY round) AS running_points
    FROM current_sessions GROUP BY season, round, driver_id
)
SELECT *, max(running_points) OVER (PARTITION BY season ORDER BY round) AS leader_points,
       leader_points - running_points AS gap_to_leader
FROM running
