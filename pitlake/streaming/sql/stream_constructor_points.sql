SELECT season, constructor_id, count(*) AS entries, count(*) FILTER (final_position = 1) AS wins,
       count(*) FILTER (final_position BETWEEN 1 AND 3) AS podiums, coalesce(sum(points), 0) AS total_points
FROM current_results
GROUP BY ALL
