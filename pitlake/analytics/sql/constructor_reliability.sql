WITH causes AS (
    SELECT season, constructor_id, completed_laps, nullif(trim(lower(status), ' '), '') AS cause,
           cause = 'finished' OR cause LIKE '+%' AS finished
    FROM current_results
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY season, constructor_id, cause) AS occurrences FROM causes
)
SELECT season, constructor_id, count(*) AS entries, count(*) FILTER (finished) AS finishes,
       count(*) FILTER (NOT finished) AS failures, count(*) FILTER (cause IS NULL) AS unknowns,
       finishes / nullif(finishes + failures, 0) AS finish_rate,
       first(cause ORDER BY occurrences DESC, cause) FILTER (NOT finished) AS top_failure,
       coalesce(sum(completed_laps), 0)::BIGINT AS total_laps
FROM counted
GROUP BY season, constructor_id
