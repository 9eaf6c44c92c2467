WITH entries AS (
    SELECT *, coalesce(final_position::DOUBLE, 'Infinity') AS place FROM current_results
)
SELECT season, constructor_id, a.driver_id AS driver_id_a, b.driver_id AS driver_id_b, count(*) AS races,
       count(*) FILTER (a.place < b.place) AS a_finished_ahead, count(*) FILTER (b.place < a.place) AS b_finished_ahead,
       count(*) FILTER (a.grid_position > 0 AND a.grid_position < b.grid_position) AS a_started_ahead,
       count(*) FILTER (b.grid_position > 0 AND b.grid_position < a.grid_position) AS b_started_ahead,
       coalesce(sum(a.points), 0) AS a_points, coalesce(sum(b.points), 0) AS b_points
FROM entries a JOIN entries b USING (season, round, constructor_id)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
