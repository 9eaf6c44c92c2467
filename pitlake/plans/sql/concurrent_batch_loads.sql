SELECT batch_id, count(*) AS bronze_rows,
       (SELECT count(*) FROM current_results c WHERE c.batch_id = r.batch_id) AS silver_rows
FROM raw_results r
GROUP BY batch_id
