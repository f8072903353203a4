-- Stored files that appear in no placement.
SELECT f.file_id, f.file_type, f.size FROM stored_files f
WHERE NOT EXISTS (SELECT 1 FROM file_placements p WHERE p.file_id = f.file_id)
