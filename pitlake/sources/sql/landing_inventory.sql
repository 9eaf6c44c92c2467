SELECT file_path, regexp_replace(file_path, '/?[^/]*$', '') AS folder, string_split(file_path, '/')[-1] AS file_name,
       strlen(content) AS size_bytes, date_trunc('second', modified_at) AS modified_at
FROM landing_files
