SELECT season, round, 'no_results' AS rule, 0::BIGINT AS affected_rows
FROM current_races ANTI JOIN current_results USING (season, round)
UNION ALL
SELECT season, round, 'not_in_calendar', count(*)
FROM current_results ANTI JOIN current_races USING (season, round) GROUP BY ALL
UNION ALL
SELECT season, round, 'date_mismatch', count(*)
FROM current_results r JOIN current_races c USING (season, round) WHERE r.race_date <> c.race_date GROUP BY ALL
UNION ALL
SELECT season, round, 'winner_count', count(*) FILTER (final_position = 1) AS winners
FROM current_results GROUP BY ALL HAVING winners <> 1
UNION ALL
SELECT season, round, 'shared_position', count(*)
FROM (FROM current_results QUALIFY count(final_position) OVER (PARTITION BY season, round, final_position) > 1)
GROUP BY ALL
UNION ALL
SELECT season, round, 'driver_twice', count(*)
FROM (FROM current_results QUALIFY count(*) OVER (PARTITION BY season, round, driver_id) > 1)
GROUP BY ALL
