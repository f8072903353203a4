-- Record, mean file size, RAM, exclusivity and fitting files of each disk that a delete request names.
WITH asked AS (SELECT DISTINCT disk_id FROM disk_requests WHERE action = 'delete' AND disk_id IS NOT NULL),
placed AS (
  SELECT p.disk_id, AVG(f.size) AS mean FROM (SELECT DISTINCT file_id, disk_id FROM file_placements) p
  JOIN stored_files f ON f.file_id = p.file_id GROUP BY p.disk_id),
ram AS (
  SELECT a.disk_id, CAST(SUM(r.size) AS BIGINT) AS total, LIST(r.company) AS companies
  FROM (SELECT DISTINCT ram_id, disk_id FROM ram_attachments) a JOIN ram_modules r ON r.ram_id = a.ram_id
  GROUP BY a.disk_id)
SELECT a.disk_id, d.disk_id IS NOT NULL AS found, d.company, d.speed, d.free_space, d.cost,
       CASE WHEN d.disk_id IS NULL THEN 0.0 ELSE COALESCE(placed.mean, 0.0) END AS avg_file_size,
       CASE WHEN d.disk_id IS NULL THEN -1 ELSE COALESCE(ram.total, -1) END AS total_ram,
       d.disk_id IS NOT NULL AND COALESCE(LEN(LIST_FILTER(ram.companies, lambda c: c <> d.company)), 0) = 0 AS is_exclusive,
       COALESCE((SELECT LIST(f.file_id ORDER BY f.file_id DESC) FROM stored_files f
                 WHERE f.size <= d.free_space), [])[1:5] AS fitting_files,
       COALESCE((SELECT LIST(f.file_id ORDER BY f.file_id) FROM stored_files f
                 WHERE f.size <= d.free_space AND f.size <= ram.total), [])[1:5] AS fitting_files_and_ram
FROM asked a LEFT JOIN (SELECT DISTINCT * FROM disks) d ON d.disk_id = a.disk_id
LEFT JOIN placed ON placed.disk_id = a.disk_id LEFT JOIN ram ON ram.disk_id = a.disk_id
