SELECT * FROM keyed_sprints
