WITH offers AS (
    SELECT run_id, batch_id,
           max(batch_id) OVER (PARTITION BY driverId ORDER BY run_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_batch
    FROM batch_runs JOIN (SELECT DISTINCT driverId, batch_id FROM raw_drivers WHERE driverId IS NOT NULL) USING (batch_id)
), counts AS (
    SELECT r.run_id, r.batch_id,
           (SELECT count(*) FROM raw_drivers d WHERE d.batch_id = r.batch_id) AS source_rows,
           count(o.run_id) FILTER (stored_batch IS NULL) AS inserted,
           count(*) FILTER (stored_batch <= o.batch_id) AS updated,
           count(*) FILTER (stored_batch > o.batch_id) AS skipped_older
    FROM batch_runs r LEFT JOIN offers o ON o.run_id = r.run_id
    GROUP BY r.run_id, r.batch_id
)
SELECT run_id, batch_id, batch_id = '' AS refused, source_rows,
       source_rows - inserted - updated - skipped_older AS rejected_rows, inserted, updated, skipped_older,
       sum(inserted) OVER (ORDER BY run_id)::BIGINT AS rows_after
FROM counts
