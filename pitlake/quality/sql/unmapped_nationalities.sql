WITH holders AS (
    SELECT nationality, true AS is_driver FROM conformed_drivers WHERE driver_id IS NOT NULL
    UNION ALL
    SELECT nationality, false FROM conformed_constructors WHERE constructor_id IS NOT NULL
)
SELECT h.nationality, count(*) FILTER (is_driver) AS drivers, count(*) FILTER (NOT is_driver) AS constructors,
       tidied.nationality_region AS suggested_region
FROM holders h
ANTI JOIN region_lookup USING (nationality)
LEFT JOIN region_lookup tidied ON tidied.nationality = regexp_replace(trim(h.nationality, ' '), ' +', ' ', 'g')
GROUP BY ALL
