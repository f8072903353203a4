-- Sum of distinct attached existing modules per disk, -1 when none.
SELECT d.disk_id, COALESCE(SUM(r.size), -1) AS total_ram
FROM disks d
LEFT JOIN (SELECT DISTINCT ram_id, disk_id FROM ram_attachments) a ON a.disk_id = d.disk_id
LEFT JOIN ram_modules r ON r.ram_id = a.ram_id
GROUP BY d.disk_id
