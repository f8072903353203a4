-- Requests, existing rows and distinct links that the delete requests of each log name.
WITH gf AS (SELECT DISTINCT file_id FROM file_requests WHERE action = 'delete'
            AND file_id IN (SELECT file_id FROM stored_files)),
     gd AS (SELECT DISTINCT disk_id FROM disk_requests WHERE action = 'delete'
            AND disk_id IN (SELECT disk_id FROM disks)),
     gr AS (SELECT DISTINCT ram_id FROM ram_requests WHERE action = 'delete'
            AND ram_id IN (SELECT ram_id FROM ram_modules))
SELECT 'file' AS entity,
       (SELECT COUNT(DISTINCT seq) FROM file_requests WHERE action = 'delete') AS requests,
       (SELECT COUNT(*) FROM gf) AS rows_deleted,
       (SELECT COUNT(*) FROM (SELECT DISTINCT file_id, disk_id FROM file_placements
                              WHERE file_id IN (SELECT file_id FROM gf))) AS links_removed
UNION ALL
SELECT 'disk',
       (SELECT COUNT(DISTINCT seq) FROM disk_requests WHERE action = 'delete'),
       (SELECT COUNT(*) FROM gd),
       (SELECT COUNT(*) FROM (SELECT DISTINCT file_id, disk_id FROM file_placements
                              WHERE disk_id IN (SELECT disk_id FROM gd)))
       + (SELECT COUNT(*) FROM (SELECT DISTINCT ram_id, disk_id FROM ram_attachments
                                WHERE disk_id IN (SELECT disk_id FROM gd)))
UNION ALL
SELECT 'ram',
       (SELECT COUNT(DISTINCT seq) FROM ram_requests WHERE action = 'delete'),
       (SELECT COUNT(*) FROM gr),
       (SELECT COUNT(*) FROM (SELECT DISTINCT ram_id, disk_id FROM ram_attachments
                              WHERE ram_id IN (SELECT ram_id FROM gr)))
