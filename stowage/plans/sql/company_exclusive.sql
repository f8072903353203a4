-- True when no attached existing module has a company other than the disk's.
SELECT d.disk_id,
       NOT EXISTS (SELECT 1 FROM ram_attachments a JOIN ram_modules r ON r.ram_id = a.ram_id
                   WHERE a.disk_id = d.disk_id AND r.company <> d.company) AS is_exclusive
FROM disks d
