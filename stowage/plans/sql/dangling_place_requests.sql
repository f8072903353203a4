-- Placement requests naming a non-null file or disk id that is not stored.
SELECT seq, CASE WHEN fm AND dm THEN 'both' WHEN fm THEN 'file' ELSE 'disk' END AS missing FROM (
  SELECT DISTINCT seq,
         file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM stored_files) AS fm,
         disk_id IS NOT NULL AND disk_id NOT IN (SELECT disk_id FROM disks) AS dm
  FROM place_requests)
WHERE fm OR dm
