WITH weekends AS (
    SELECT season, s.final_position AS sprint, r.final_position AS race, r.batch_id IS NULL AS alone
    FROM current_sprints s LEFT JOIN current_results r USING (season, round, constructor_id, driver_id)
)
SELECT season, count(*) AS sprint_entries, count(*) FILTER (alone) AS without_race,
       count(*) FILTER (sprint IS NOT NULL AND race IS NOT NULL) AS classified_pairs,
       count(*) FILTER (race < sprint) AS improved, count(*) FILTER (race > sprint) AS worsened,
       count(*) FILTER (race = 1 AND sprint = 1) AS double_wins,
       nullif(corr(sprint, race), 'NaN'::DOUBLE) AS position_correlation
FROM weekends
GROUP BY season
