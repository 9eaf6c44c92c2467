SELECT * FROM session_fact
