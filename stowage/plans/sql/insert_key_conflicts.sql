-- Valid inserts whose id is stored already or repeats an earlier valid insert of the same log.
WITH fv AS (SELECT DISTINCT seq, file_id AS id FROM file_requests
            WHERE action = 'insert' AND file_id > 0 AND file_type IS NOT NULL AND size >= 0),
     dv AS (SELECT DISTINCT seq, disk_id AS id FROM disk_requests
            WHERE action = 'insert' AND disk_id > 0 AND company IS NOT NULL AND speed > 0
              AND free_space >= 0 AND cost > 0),
     rv AS (SELECT DISTINCT seq, ram_id AS id FROM ram_requests
            WHERE action = 'insert' AND ram_id > 0 AND company IS NOT NULL AND size > 0)
SELECT * FROM (
  SELECT 'file_requests' AS log_name, seq, id,
         CASE WHEN id IN (SELECT file_id FROM stored_files) THEN 'exists'
              WHEN EXISTS (SELECT 1 FROM fv e WHERE e.id = v.id AND e.seq < v.seq) THEN 'repeat' END AS conflict
  FROM fv v
  UNION ALL
  SELECT 'disk_requests', seq, id,
         CASE WHEN id IN (SELECT disk_id FROM disks) THEN 'exists'
              WHEN EXISTS (SELECT 1 FROM dv e WHERE e.id = v.id AND e.seq < v.seq) THEN 'repeat' END
  FROM dv v
  UNION ALL
  SELECT 'ram_requests', seq, id,
         CASE WHEN id IN (SELECT ram_id FROM ram_modules) THEN 'exists'
              WHEN EXISTS (SELECT 1 FROM rv e WHERE e.id = v.id AND e.seq < v.seq) THEN 'repeat' END
  FROM rv v)
WHERE conflict IS NOT NULL
