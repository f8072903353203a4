-- Stored files whose size fits each disk's free space, by a plain theta join.
SELECT d.disk_id, COUNT(f.file_id) AS fitting_files
FROM disks d LEFT JOIN stored_files f ON f.size <= d.free_space
GROUP BY d.disk_id
