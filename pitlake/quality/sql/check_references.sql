WITH sessions AS (
    SELECT 'results' AS child, season, round, constructorId, driverId FROM raw_results
    UNION ALL
    SELECT 'sprints', season, round, constructorId, driverId FROM raw_sprints
), unmatched(child_table, parent_table, season, round, parent_id) AS (
    SELECT child, 'races', season, round, NULL::VARCHAR FROM sessions ANTI JOIN raw_races USING (season, round)
    UNION ALL
    SELECT child, 'constructors', NULL, NULL, constructorId FROM sessions ANTI JOIN raw_constructors USING (constructorId)
    UNION ALL
    SELECT child, 'drivers', NULL, NULL, driverId FROM sessions ANTI JOIN raw_drivers USING (driverId)
    UNION ALL
    SELECT 'races', 'circuits', NULL, NULL, circuitId FROM raw_races ANTI JOIN raw_circuits USING (circuitId)
)
SELECT *, count(*) AS orphan_rows FROM unmatched GROUP BY ALL
