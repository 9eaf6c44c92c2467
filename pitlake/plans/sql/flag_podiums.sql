SELECT season, round, constructorId, driverId, position, position BETWEEN 1 AND 3 AS is_podium FROM raw_results
