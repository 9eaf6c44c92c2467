SELECT * FROM session_fact WHERE season = 2025
