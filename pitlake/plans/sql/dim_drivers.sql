SELECT driver_id, driver_name, date_of_birth, nationality, nationality_region
FROM conformed_drivers LEFT JOIN region_lookup USING (nationality)
