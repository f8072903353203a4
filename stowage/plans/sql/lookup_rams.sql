-- Stored record of each distinct non-null module id the link log names.
SELECT q.ram_id, r.ram_id IS NOT NULL AS found, r.company, r.size
FROM (SELECT DISTINCT ram_id FROM link_requests WHERE ram_id IS NOT NULL) q
LEFT JOIN ram_modules r ON r.ram_id = q.ram_id
