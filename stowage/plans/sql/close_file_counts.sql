-- Close and far file counts per stored file; an unplaced file is close to all others.
WITH shared AS (
  SELECT a.file_id, b.file_id AS other_file_id, COUNT(DISTINCT a.disk_id) AS shared_disks
  FROM file_placements a JOIN file_placements b ON a.disk_id = b.disk_id AND a.file_id <> b.file_id
  GROUP BY a.file_id, b.file_id),
total AS (SELECT file_id, COUNT(DISTINCT disk_id) AS total_disks FROM file_placements GROUP BY file_id),
verdict AS (
  SELECT s.file_id, 2 * s.shared_disks >= t.total_disks AS is_close
  FROM shared s JOIN total t ON t.file_id = s.file_id)
SELECT f.file_id,
       CASE WHEN f.file_id NOT IN (SELECT file_id FROM file_placements)
            THEN (SELECT COUNT(DISTINCT file_id) FROM stored_files) - 1
            ELSE (SELECT COUNT(*) FROM verdict v WHERE v.file_id = f.file_id AND v.is_close) END AS close_files,
       CASE WHEN f.file_id NOT IN (SELECT file_id FROM file_placements) THEN 0
            ELSE (SELECT COUNT(*) FROM verdict v WHERE v.file_id = f.file_id AND NOT v.is_close) END AS far_files
FROM stored_files f
