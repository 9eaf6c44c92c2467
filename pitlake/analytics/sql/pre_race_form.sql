WITH by_driver AS (
    SELECT season, round, driver_id, row_number() OVER career - 1 AS driver_prior_races,
           avg(coalesce(sum(points), 0)) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS driver_form
    FROM current_results GROUP BY season, round, driver_id
    WINDOW career AS (PARTITION BY driver_id ORDER BY season, round)
), by_constructor AS (
    SELECT season, round, constructor_id, row_number() OVER career - 1 AS constructor_prior_races,
           avg(coalesce(sum(points), 0)) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS constructor_form
    FROM current_results GROUP BY season, round, constructor_id
    WINDOW career AS (PARTITION BY constructor_id ORDER BY season, round)
)
SELECT season, round, constructor_id, driver_id, driver_prior_races, driver_form, constructor_prior_races, constructor_form
FROM current_results
JOIN by_driver USING (season, round, driver_id)
JOIN by_constructor USING (season, round, constructor_id)
