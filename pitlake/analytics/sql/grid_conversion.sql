SELECT session_type, grid_position, count(*) AS entries,
       count(*) FILTER (final_position = 1) / count(*) AS win_rate,
       count(*) FILTER (final_position BETWEEN 1 AND 3) / count(*) AS podium_rate,
       count(*) FILTER (points > 0) / count(*) AS scoring_rate,
       median(final_position) AS median_position,
       avg(grid_position::BIGINT - final_position) FILTER (grid_position > 0) AS mean_places_gained
FROM current_sessions
GROUP BY ALL
