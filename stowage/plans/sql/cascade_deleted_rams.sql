-- Attachments of stored modules named by delete requests.
SELECT DISTINCT ram_id, disk_id FROM ram_attachments
WHERE ram_id IN (SELECT ram_id FROM ram_requests WHERE action = 'delete'
                 AND ram_id IN (SELECT ram_id FROM ram_modules))
