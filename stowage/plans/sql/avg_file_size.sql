-- Mean stored size of the distinct existing files on each disk, 0 when none.
SELECT d.disk_id, COALESCE(AVG(f.size), 0.0) AS avg_size
FROM disks d
LEFT JOIN (SELECT DISTINCT file_id, disk_id FROM file_placements) p ON p.disk_id = d.disk_id
LEFT JOIN stored_files f ON f.file_id = p.file_id
GROUP BY d.disk_id
