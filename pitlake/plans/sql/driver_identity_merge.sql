-- DuckDB's edit distance counts bytes, so the names are compared character by character instead.
WITH RECURSIVE ids AS (
    SELECT driver_id, min(unknown) AS unknown, replace(lower(driver_id), ' ', '') AS folded
    FROM (SELECT driver_id, false AS unknown FROM conformed_drivers UNION SELECT driver_id, true FROM current_results)
    WHERE driver_id IS NOT NULL
    GROUP BY driver_id
), named AS (
    SELECT driver_id, real_day(date_of_birth) AS born, replace(lower(driver_name), ' ', '') AS name
    FROM conformed_drivers
    WHERE driver_id IS NOT NULL AND replace(driver_name, ' ', '') <> ''
), links AS (
    SELECT a.driver_id, b.driver_id AS other FROM ids a JOIN ids b USING (folded) WHERE folded <> ''
    UNION
    SELECT a.driver_id, b.driver_id FROM named a JOIN named b USING (born)
    WHERE list_contains([a.name[:i] = b.name[:i] AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:])
                         OR a.name[i + 1:] = b.name[i + 2:]) FOR i IN range(length(a.name) + 1)], true)
), reached(driver_id, origin) AS (
    SELECT driver_id, driver_id FROM ids
    UNION
    SELECT other, origin FROM reached JOIN links USING (driver_id)
), masters AS (
    SELECT reached.driver_id, first(origin ORDER BY unknown, origin) AS master_id
    FROM reached JOIN ids ON ids.driver_id = origin
    GROUP BY ALL
), own AS (
    SELECT driver_id, count(*) AS entries FROM current_results GROUP BY ALL
), shared AS (
    SELECT master_id, count(DISTINCT (season, round, constructor_id)) AS entries
    FROM current_results JOIN masters USING (driver_id)
    GROUP BY ALL
)
SELECT driver_id, master_id, coalesce(own.entries, 0) AS own_entries, coalesce(shared.entries, 0) AS person_entries
FROM masters LEFT JOIN own USING (driver_id) LEFT JOIN shared USING (master_id)
