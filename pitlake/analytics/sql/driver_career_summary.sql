SELECT driver_id, min(season) AS first_season, max(season) AS last_season, count(DISTINCT season) AS seasons,
       count(DISTINCT constructor_id) AS constructors, coalesce(sum(points), 0) AS total_points,
       count(*) FILTER (NOT in_race) AS sprint_entries, count(*) FILTER (in_race) AS race_entries,
       count(*) FILTER (in_race AND final_position = 1) AS wins,
       count(*) FILTER (in_race AND final_position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (in_race AND grid_position = 1) AS poles,
       min(final_position) FILTER (in_race) AS best_position, avg(final_position) FILTER (in_race) AS mean_position
FROM (SELECT *, session_type = 'RACE' AS in_race FROM current_sessions)
GROUP BY driver_id
