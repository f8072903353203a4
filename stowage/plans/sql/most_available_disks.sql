-- Top five disks by fitting files, speed, then id; disks fitting nothing left out.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY file_count DESC, speed DESC, disk_id) AS INTEGER) AS rank,
       disk_id, file_count, speed
FROM (SELECT d.disk_id, d.speed, COUNT(*) AS file_count
      FROM disks d JOIN stored_files f ON f.size <= d.free_space
      GROUP BY d.disk_id, d.speed)
ORDER BY file_count DESC, speed DESC, disk_id
LIMIT 5
