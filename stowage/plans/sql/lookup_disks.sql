-- Stored record of each distinct non-null disk id the placement log names.
SELECT q.disk_id, d.disk_id IS NOT NULL AS found, d.company, d.speed, d.free_space, d.cost
FROM (SELECT DISTINCT disk_id FROM place_requests WHERE disk_id IS NOT NULL) q
LEFT JOIN disks d ON d.disk_id = q.disk_id
