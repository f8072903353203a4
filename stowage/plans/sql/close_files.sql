-- Ten lowest ids of files close to each stored file, ranked from 1.
WITH shared AS (
  SELECT a.file_id, b.file_id AS other_file_id, COUNT(DISTINCT a.disk_id) AS shared_disks
  FROM file_placements a JOIN file_placements b ON a.disk_id = b.disk_id AND a.file_id <> b.file_id
  GROUP BY a.file_id, b.file_id),
total AS (SELECT file_id, COUNT(DISTINCT disk_id) AS total_disks FROM file_placements GROUP BY file_id),
close AS (
  SELECT s.file_id, s.other_file_id FROM shared s JOIN total t ON t.file_id = s.file_id
  WHERE 2 * s.shared_disks >= t.total_disks AND s.file_id IN (SELECT file_id FROM stored_files)
  UNION ALL
  SELECT f1.file_id, f2.file_id FROM stored_files f1 JOIN stored_files f2 ON f1.file_id <> f2.file_id
  WHERE f1.file_id NOT IN (SELECT file_id FROM file_placements))
SELECT file_id, CAST(rank AS INTEGER) AS rank, other_file_id FROM (
  SELECT file_id, other_file_id, ROW_NUMBER() OVER (PARTITION BY file_id ORDER BY other_file_id) AS rank
  FROM close)
WHERE rank <= 10
