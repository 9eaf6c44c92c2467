-- Only a driver without a smaller teammate can be the smallest of a component.
WITH RECURSIVE degrees AS (
    SELECT driver_id, count(teammate_id) AS teammates, min(teammate_id) AS smallest
    FROM (SELECT DISTINCT driverId AS driver_id FROM keyed_results) LEFT JOIN teammate_links USING (driver_id)
    GROUP BY ALL
), reached(driver_id, origin) AS (
    SELECT driver_id, driver_id FROM degrees WHERE coalesce(driver_id < smallest, true)
    UNION
    SELECT teammate_id, origin FROM reached JOIN teammate_links USING (driver_id) WHERE origin < teammate_id
)
SELECT driver_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size, teammates
FROM reached JOIN degrees USING (driver_id)
GROUP BY driver_id, teammates
