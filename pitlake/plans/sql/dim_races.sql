SELECT season, round, race_name, race_date, circuit_name, locality, country
FROM conformed_races JOIN current_circuits USING (circuit_id)
