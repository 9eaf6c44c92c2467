SELECT season, cause, count(*) AS cars
FROM current_results
JOIN (VALUES ('R', 'retired'), ('D', 'disqualified'), ('W', 'withdrew')) AS codes(final_position_text, cause)
USING (final_position_text)
GROUP BY ALL
