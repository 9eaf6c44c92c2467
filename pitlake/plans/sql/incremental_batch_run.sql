WITH delivered AS (
    SELECT 'circuits' AS source, batch_id, circuitId AS business_key FROM raw_circuits
    UNION ALL SELECT 'races', batch_id, season || '/' || round FROM raw_races
    UNION ALL SELECT 'constructors', batch_id, constructorId FROM raw_constructors
    UNION ALL SELECT 'drivers', batch_id, driverId FROM raw_drivers
    UNION ALL SELECT 'results', batch_id, season || '/' || round || '/' || hex(constructorId) || '/' || driverId
    FROM raw_results
    UNION ALL SELECT 'sprints', batch_id, season || '/' || round || '/' || hex(constructorId) || '/' || driverId
    FROM raw_sprints
), newest AS (
    SELECT max(batch_id) FROM delivered
), counts AS (
    SELECT source, count(*) FILTER (batch_id < (FROM newest)) AS raw_before, count(batch_id) AS raw_after,
           count(DISTINCT business_key) FILTER (batch_id < (FROM newest)) AS keys_before,
           count(DISTINCT business_key) AS keys_after
    FROM unnest(['circuits', 'races', 'constructors', 'drivers', 'results', 'sprints']) AS sources(source)
    LEFT JOIN delivered USING (source)
    GROUP BY source
), older_races AS (
    SELECT circuitId FROM race_versions
    WHERE season IS NOT NULL AND round IS NOT NULL AND batch_id < (FROM newest)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY season, round)
)
SELECT 'bronze' AS layer, source AS table_name, raw_before AS rows_before, raw_after AS rows_after FROM counts
UNION ALL SELECT 'silver', source, keys_before, keys_after FROM counts
UNION ALL SELECT 'gold', 'dim_' || source, keys_before, keys_after FROM counts WHERE source IN ('constructors', 'drivers')
UNION ALL SELECT 'gold', 'ref_nationality_region', count(*), count(*) FROM region_lookup
UNION ALL SELECT 'gold', 'fact_session_results', sum(keys_before)::BIGINT, sum(keys_after)::BIGINT
FROM counts WHERE source IN ('results', 'sprints')
UNION ALL SELECT 'gold', 'dim_races',
    (SELECT count(*) FROM older_races WHERE circuitId IN (SELECT circuitId FROM raw_circuits WHERE batch_id < (FROM newest))),
    (SELECT count(*) FROM current_races JOIN current_circuits USING (circuit_id))
