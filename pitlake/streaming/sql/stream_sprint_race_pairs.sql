SELECT season, round, constructor_id, driver_id, s.final_position AS sprint_position, r.final_position AS race_position,
       coalesce(s.points::DOUBLE, 0) + coalesce(r.points::DOUBLE, 0) AS weekend_points
FROM current_sprints s JOIN current_results r USING (season, round, constructor_id, driver_id)
