-- Placements and attachments of stored disks named by delete requests.
WITH gone AS (SELECT DISTINCT disk_id FROM disk_requests
              WHERE action = 'delete' AND disk_id IN (SELECT disk_id FROM disks))
SELECT DISTINCT 'placement' AS link_kind, file_id AS item_id, disk_id FROM file_placements
WHERE disk_id IN (SELECT disk_id FROM gone)
UNION
SELECT DISTINCT 'attachment', ram_id, disk_id FROM ram_attachments WHERE disk_id IN (SELECT disk_id FROM gone)
