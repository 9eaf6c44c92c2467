WITH entered AS (
    SELECT constructor_id, season, round, coalesce(bool_or(points > 0), false) AS scored FROM current_results GROUP BY ALL
), marked AS (
    SELECT *, count(*) FILTER (NOT scored) OVER (
        PARTITION BY constructor_id ORDER BY season DESC, round DESC) AS blanks_since
    FROM entered
), streaks AS (
    SELECT constructor_id, count(*) AS streak, min(season) AS start_season,
           first(round ORDER BY season, round) AS start_round
    FROM marked WHERE scored GROUP BY constructor_id, blanks_since
    QUALIFY row_number() OVER (PARTITION BY constructor_id ORDER BY streak DESC, blanks_since DESC) = 1
)
SELECT constructor_id, count(*) AS races, count(*) FILTER (scored) AS scoring_races,
       coalesce(streak, 0) AS longest_streak, start_season, start_round,
       count(*) FILTER (blanks_since = 0) AS ongoing_streak
FROM marked LEFT JOIN streaks USING (constructor_id)
GROUP BY ALL
