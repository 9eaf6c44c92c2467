WITH totals AS (
    SELECT season, driver_id, coalesce(sum(points), 0) AS awarded_points,
           coalesce(sum(earned), 0)::BIGINT AS rescored_points
    FROM current_results
    LEFT JOIN (VALUES (1, 10), (2, 6), (3, 4), (4, 3), (5, 2), (6, 1)) AS scale(final_position, earned)
    USING (final_position)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY season ORDER BY awarded_points DESC) AS awarded_standing,
       rank() OVER (PARTITION BY season ORDER BY rescored_points DESC) AS rescored_standing,
       awarded_standing - rescored_standing AS places_gained
FROM totals
