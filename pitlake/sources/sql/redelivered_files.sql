SELECT file_path, dataset, batch_id, first(file_path) OVER copies AS original_path,
       batch_id = first(batch_id) OVER copies AS same_batch
FROM landing_files
WHERE content <> ''
WINDOW copies AS (PARTITION BY dataset, content ORDER BY modified_at, file_path)
QUALIFY row_number() OVER copies > 1
