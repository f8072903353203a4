-- Five highest fitting file ids per disk, ranked from 1.
SELECT disk_id, CAST(rank AS INTEGER) AS rank, file_id FROM (
  SELECT d.disk_id, f.file_id, ROW_NUMBER() OVER (PARTITION BY d.disk_id ORDER BY f.file_id DESC) AS rank
  FROM disks d JOIN stored_files f ON f.size <= d.free_space)
WHERE rank <= 5
