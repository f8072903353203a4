-- Link requests naming a non-null module or disk id that is not stored.
SELECT seq, CASE WHEN rm AND dm THEN 'both' WHEN rm THEN 'ram' ELSE 'disk' END AS missing FROM (
  SELECT DISTINCT seq,
         ram_id IS NOT NULL AND ram_id NOT IN (SELECT ram_id FROM ram_modules) AS rm,
         disk_id IS NOT NULL AND disk_id NOT IN (SELECT disk_id FROM disks) AS dm
  FROM link_requests)
WHERE rm OR dm
