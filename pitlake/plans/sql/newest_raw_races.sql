SELECT * FROM race_versions QUALIFY batch_id = max(batch_id) OVER (PARTITION BY season, round)
