-- Copies on existing disks, their cost and the replicated flag, per stored file.
SELECT f.file_id, f.file_type, f.size,
       COUNT(d.disk_id) AS copies,
       COALESCE(SUM(d.cost * f.size), 0) AS storage_cost,
       COUNT(d.disk_id) >= 2 AS replicated
FROM stored_files f
LEFT JOIN (SELECT DISTINCT file_id, disk_id FROM file_placements) p ON p.file_id = f.file_id
LEFT JOIN disks d ON d.disk_id = p.disk_id
GROUP BY f.file_id, f.file_type, f.size
