SELECT constructor_id, constructor_name, nationality, nationality_region
FROM conformed_constructors LEFT JOIN region_lookup USING (nationality)
