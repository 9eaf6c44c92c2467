SELECT * EXCLUDE (batch_id) FROM current_sprints
