SELECT driverId AS id, name.familyName AS name, url, nationality FROM raw_drivers
UNION ALL
SELECT constructorId, name, url, nationality FROM raw_constructors
