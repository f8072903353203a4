-- First broken rule of each distinct file insert request.
SELECT seq, rule FROM (
  SELECT DISTINCT seq, CASE WHEN file_id IS NULL THEN 'null_file_id' WHEN file_type IS NULL THEN 'null_file_type'
    WHEN size IS NULL THEN 'null_size' WHEN file_id <= 0 THEN 'bad_file_id' WHEN size < 0 THEN 'bad_size' END AS rule
  FROM file_requests WHERE action = 'insert')
WHERE rule IS NOT NULL
