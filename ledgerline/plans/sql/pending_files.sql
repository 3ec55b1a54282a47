-- Delivered files with no warehouse load recorded.
SELECT file_name, MIN(entity) AS entity, MIN(batch_date) AS batch_date
FROM landing_files
WHERE file_name NOT IN (SELECT file_name FROM loaded_files WHERE target = 'warehouse')
GROUP BY file_name
