SELECT * FROM conformed_results
