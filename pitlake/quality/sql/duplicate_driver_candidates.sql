-- DuckDB's levenshtein counts bytes, so the one edit is looked for character by character.
WITH named AS (
    SELECT driver_id, date_of_birth, replace(lower(driver_name), ' ', '') AS name
    FROM conformed_drivers
    WHERE name <> '' AND real_day(date_of_birth) IS NOT NULL
)
SELECT a.driver_id AS driver_id_a, b.driver_id AS driver_id_b, date_of_birth, (a.name <> b.name)::INTEGER AS name_distance
FROM named a JOIN named b USING (date_of_birth)
WHERE a.driver_id < b.driver_id AND list_bool_or(list_transform(
    range(greatest(length(a.name), length(b.name))),
    lambda i: left(a.name, i) = left(b.name, i) AND (
        substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
        OR substr(a.name, i + 1) = substr(b.name, i + 2))))
