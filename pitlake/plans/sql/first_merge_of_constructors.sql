SELECT * FROM conformed_constructors WHERE constructor_id IS NOT NULL
