-- Disks holding a file that is also placed on a different disk.
SELECT DISTINCT p1.disk_id
FROM file_placements p1 JOIN file_placements p2 ON p1.file_id = p2.file_id AND p1.disk_id <> p2.disk_id
