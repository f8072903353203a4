-- One line per disk: files, used space, mean size, RAM (-1 when none), exclusivity, fitting files.
WITH pf AS (SELECT p.disk_id, f.file_id, f.size
            FROM (SELECT DISTINCT file_id, disk_id FROM file_placements) p
            JOIN stored_files f ON f.file_id = p.file_id),
     ra AS (SELECT a.disk_id, r.ram_id, r.size, r.company
            FROM (SELECT DISTINCT ram_id, disk_id FROM ram_attachments) a
            JOIN ram_modules r ON r.ram_id = a.ram_id)
SELECT d.disk_id, d.company,
       (SELECT COUNT(*) FROM pf WHERE pf.disk_id = d.disk_id) AS file_count,
       (SELECT COALESCE(SUM(size), 0) FROM pf WHERE pf.disk_id = d.disk_id) AS used_space,
       (SELECT COALESCE(AVG(size), 0.0) FROM pf WHERE pf.disk_id = d.disk_id) AS avg_file_size,
       (SELECT COALESCE(SUM(size), -1) FROM ra WHERE ra.disk_id = d.disk_id) AS total_ram,
       NOT EXISTS (SELECT 1 FROM ra WHERE ra.disk_id = d.disk_id AND ra.company <> d.company) AS is_exclusive,
       (SELECT COUNT(*) FROM stored_files f WHERE f.size <= d.free_space) AS fitting_files
FROM disks d
