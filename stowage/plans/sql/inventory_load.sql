-- Rows read, repeats, clean and quarantined distinct rows of each snapshot table.
WITH f AS (SELECT file_id, file_type, size, COUNT(*) AS c FROM stored_files GROUP BY ALL),
fk AS (SELECT file_id, COUNT(*) AS n FROM f WHERE file_id > 0 AND size >= 0 AND file_type IS NOT NULL GROUP BY file_id),
fr AS (SELECT f.*, CASE WHEN f.file_id IS NULL OR file_type IS NULL OR size IS NULL THEN 'null'
                        WHEN f.file_id <= 0 OR size < 0 THEN 'range'
                        WHEN fk.n > 1 THEN 'key' END AS rule
       FROM f LEFT JOIN fk ON fk.file_id = f.file_id),
d AS (SELECT disk_id, company, speed, free_space, cost, COUNT(*) AS c FROM disks GROUP BY ALL),
dk AS (SELECT disk_id, COUNT(*) AS n FROM d WHERE disk_id > 0 AND speed > 0 AND cost > 0 AND free_space >= 0 AND company IS NOT NULL GROUP BY disk_id),
dr AS (SELECT d.*, CASE WHEN d.disk_id IS NULL OR company IS NULL OR speed IS NULL OR free_space IS NULL
                             OR cost IS NULL THEN 'null'
                        WHEN d.disk_id <= 0 OR speed <= 0 OR free_space < 0 OR cost <= 0 THEN 'range'
                        WHEN dk.n > 1 THEN 'key' END AS rule
       FROM d LEFT JOIN dk ON dk.disk_id = d.disk_id),
r AS (SELECT ram_id, company, size, COUNT(*) AS c FROM ram_modules GROUP BY ALL),
rk AS (SELECT ram_id, COUNT(*) AS n FROM r WHERE ram_id > 0 AND size > 0 AND company IS NOT NULL GROUP BY ram_id),
rr AS (SELECT r.*, CASE WHEN r.ram_id IS NULL OR company IS NULL OR size IS NULL THEN 'null'
                        WHEN r.ram_id <= 0 OR size <= 0 THEN 'range'
                        WHEN rk.n > 1 THEN 'key' END AS rule
       FROM r LEFT JOIN rk ON rk.ram_id = r.ram_id),
p AS (SELECT file_id, disk_id, COUNT(*) AS c FROM file_placements GROUP BY ALL),
pr AS (SELECT p.*, CASE WHEN file_id IS NULL OR disk_id IS NULL THEN 'null'
                        WHEN file_id <= 0 OR disk_id <= 0 THEN 'range'
                        WHEN file_id NOT IN (SELECT file_id FROM fr WHERE rule IS NULL)
                          OR disk_id NOT IN (SELECT disk_id FROM dr WHERE rule IS NULL) THEN 'reference' END AS rule
       FROM p),
a AS (SELECT ram_id, disk_id, COUNT(*) AS c FROM ram_attachments GROUP BY ALL),
ar AS (SELECT a.*, CASE WHEN ram_id IS NULL OR disk_id IS NULL THEN 'null'
                        WHEN ram_id <= 0 OR disk_id <= 0 THEN 'range'
                        WHEN ram_id NOT IN (SELECT ram_id FROM rr WHERE rule IS NULL)
                          OR disk_id NOT IN (SELECT disk_id FROM dr WHERE rule IS NULL) THEN 'reference' END AS rule
       FROM a),
allr AS (SELECT 'stored_files' AS table_name, c, rule FROM fr UNION ALL
         SELECT 'disks', c, rule FROM dr UNION ALL
         SELECT 'ram_modules', c, rule FROM rr UNION ALL
         SELECT 'file_placements', c, rule FROM pr UNION ALL
         SELECT 'ram_attachments', c, rule FROM ar)
SELECT table_name,
       CAST(SUM(c) AS BIGINT) AS rows_read,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS repeats,
       CAST(COUNT(*) FILTER (WHERE rule IS NULL) AS BIGINT) AS rows_written,
       CAST(COUNT(*) FILTER (WHERE rule IS NOT NULL) AS BIGINT) AS rows_quarantined
FROM allr GROUP BY table_name
