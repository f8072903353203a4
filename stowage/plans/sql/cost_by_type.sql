-- Disk cost times file size over distinct placements on existing disks, per type.
SELECT f.file_type, COALESCE(SUM(d.cost * f.size), 0) AS total_cost
FROM stored_files f
LEFT JOIN (SELECT DISTINCT file_id, disk_id FROM file_placements) p ON p.file_id = f.file_id
LEFT JOIN disks d ON d.disk_id = p.disk_id
GROUP BY f.file_type
