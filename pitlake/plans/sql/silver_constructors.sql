SELECT constructor_id, constructor_name, nationality FROM conformed_constructors
