SELECT season, round, constructorId, driverId, position, position = 1 AS is_win FROM raw_results
