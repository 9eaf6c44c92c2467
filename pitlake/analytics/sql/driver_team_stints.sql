WITH moves AS (
    SELECT *, constructor_id IS DISTINCT FROM lag(constructor_id) OVER (
        PARTITION BY driver_id ORDER BY season, round, constructor_id) AS moved
    FROM current_results
), numbered AS (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY driver_id ORDER BY season, round, constructor_id)::INTEGER AS stint
    FROM moves
)
SELECT driver_id, stint, constructor_id, min(season) AS first_season, first(round ORDER BY season, round) AS first_round,
       max(season) AS last_season, last(round ORDER BY season, round) AS last_round, count(*) AS entries,
       coalesce(sum(points), 0) AS total_points
FROM numbered
GROUP BY ALL
