SELECT 'bronze' AS layer, 'circuits' AS table_name, count(*) AS row_count FROM raw_circuits
UNION ALL SELECT 'bronze', 'races', count(*) FROM raw_races
UNION ALL SELECT 'bronze', 'constructors', count(*) FROM raw_constructors
UNION ALL SELECT 'bronze', 'drivers', count(*) FROM raw_drivers
UNION ALL SELECT 'bronze', 'results', count(*) FROM raw_results
UNION ALL SELECT 'bronze', 'sprints', count(*) FROM raw_sprints
-- Circuits arrive as CSV, where an empty id reads as null.
UNION ALL SELECT 'silver', 'circuits', count(*) FROM current_circuits WHERE circuit_id <> ''
UNION ALL SELECT 'silver', 'races', count(*) FROM conformed_races
UNION ALL SELECT 'silver', 'constructors', count(*) FROM conformed_constructors
UNION ALL SELECT 'silver', 'drivers', count(*) FROM conformed_drivers
UNION ALL SELECT 'silver', 'results', count(*) FROM conformed_results
UNION ALL SELECT 'silver', 'sprints', count(*) FROM current_sprints
UNION ALL SELECT 'gold', 'ref_nationality_region', count(*) FROM region_lookup
UNION ALL SELECT 'gold', 'dim_races', count(*) FROM (
    SELECT circuitId FROM raw_races
    QUALIFY row_number() OVER (
        PARTITION BY season, round
        ORDER BY batch_id DESC, nullif(url, '') DESC, nullif(raceName, '') DESC, date DESC, circuitId DESC) = 1
) WHERE circuitId IN (SELECT circuitId FROM raw_circuits WHERE circuitId <> '')
UNION ALL SELECT 'gold', 'dim_constructors', count(*) FROM conformed_constructors
UNION ALL SELECT 'gold', 'dim_drivers', count(*) FROM conformed_drivers
UNION ALL SELECT 'gold', 'fact_session_results', count(*) FROM session_fact
