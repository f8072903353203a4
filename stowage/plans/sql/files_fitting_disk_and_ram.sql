-- Five lowest file ids fitting both free space and total attached RAM, per disk with RAM.
WITH ram AS (
  SELECT a.disk_id, SUM(r.size) AS total_ram
  FROM (SELECT DISTINCT ram_id, disk_id FROM ram_attachments) a JOIN ram_modules r ON r.ram_id = a.ram_id
  GROUP BY a.disk_id)
SELECT disk_id, CAST(rank AS INTEGER) AS rank, file_id FROM (
  SELECT d.disk_id, f.file_id, ROW_NUMBER() OVER (PARTITION BY d.disk_id ORDER BY f.file_id) AS rank
  FROM disks d JOIN ram ON ram.disk_id = d.disk_id
  JOIN stored_files f ON f.size <= d.free_space AND f.size <= ram.total_ram)
WHERE rank <= 5
