SELECT nationality, driver_id, nationality_region
FROM conformed_drivers LEFT JOIN region_lookup USING (nationality)
WHERE driver_id IS NOT NULL
