WITH checks AS (
    SELECT batch_id, count(*) AS source_rows, count(*) FILTER (NOT complete) AS null_key_rows,
           count(*) FILTER (complete)
               - count(DISTINCT (season, round, constructorId, driverId)) FILTER (complete) AS repeated_key_rows,
           count(driverId) FILTER (NOT known) AS unknown_driver_rows,
           null_key_rows * 50 <= source_rows AS published
    FROM (SELECT *, (season + round || constructorId || driverId) IS NOT NULL AS complete,
                 EXISTS (FROM raw_drivers d WHERE d.driverId = r.driverId) AS known
          FROM raw_results r)
    GROUP BY batch_id
), silver AS (
    SELECT max(batch_id) AS batch_id FROM keyed_results
    WHERE batch_id IN (SELECT batch_id FROM checks WHERE published)
    GROUP BY season, round, constructorId, driverId
)
SELECT *, (SELECT count(*) FROM silver WHERE silver.batch_id = checks.batch_id) AS silver_rows FROM checks
