-- First broken rule of each distinct RAM insert request.
SELECT seq, rule FROM (
  SELECT DISTINCT seq, CASE WHEN ram_id IS NULL THEN 'null_ram_id' WHEN company IS NULL THEN 'null_company'
    WHEN size IS NULL THEN 'null_size' WHEN ram_id <= 0 THEN 'bad_ram_id' WHEN size <= 0 THEN 'bad_size' END AS rule
  FROM ram_requests WHERE action = 'insert')
WHERE rule IS NOT NULL
