WITH records AS (
    SELECT circuit_id, country, constructor_id, count(DISTINCT (season, round)) AS races,
           count(*) FILTER (final_position = 1) AS wins, coalesce(sum(points), 0) AS total_points
    FROM current_results JOIN current_races USING (season, round) JOIN current_circuits USING (circuit_id)
    GROUP BY ALL
)
SELECT circuit_id,
       row_number() OVER (PARTITION BY circuit_id ORDER BY wins DESC, total_points DESC, constructor_id)::INTEGER AS place,
       country, constructor_id, races, wins, total_points
FROM records
QUALIFY place <= 3
