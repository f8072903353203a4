-- Attached RAM per disk that has at least one existing attached module.
SELECT a.disk_id, SUM(r.size) AS total_ram
FROM (SELECT DISTINCT ram_id, disk_id FROM ram_attachments) a
JOIN ram_modules r ON r.ram_id = a.ram_id
GROUP BY a.disk_id
