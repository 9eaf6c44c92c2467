SELECT season, round, constructorId, driverId, points, points > 0 AS has_points FROM raw_results
