WITH wins AS (
    SELECT season, driver_id, round, c.race_date, (c.race_date - real_day(date_of_birth))::INTEGER AS age_days
    FROM current_results JOIN current_races c USING (season, round) JOIN conformed_drivers USING (driver_id)
    WHERE final_position = 1 AND age_days >= 0
    QUALIFY row_number() OVER (PARTITION BY season, driver_id ORDER BY age_days, round) = 1
)
SELECT season, row_number() OVER (PARTITION BY season ORDER BY age_days, driver_id)::INTEGER AS place,
       driver_id, round, race_date, age_days
FROM wins
QUALIFY place <= 10
