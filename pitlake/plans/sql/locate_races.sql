SELECT circuit_id, season, round, latitude, longitude FROM current_races JOIN current_circuits USING (circuit_id)
