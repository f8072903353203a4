-- Stored record of each distinct non-null file id the placement log names.
SELECT q.file_id, f.file_id IS NOT NULL AS found, f.file_type, f.size
FROM (SELECT DISTINCT file_id FROM place_requests WHERE file_id IS NOT NULL) q
LEFT JOIN stored_files f ON f.file_id = q.file_id
