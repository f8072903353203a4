-- First broken rule of each distinct disk insert request.
SELECT seq, rule FROM (
  SELECT DISTINCT seq, CASE WHEN disk_id IS NULL THEN 'null_disk_id' WHEN company IS NULL THEN 'null_company'
    WHEN speed IS NULL THEN 'null_speed' WHEN free_space IS NULL THEN 'null_free_space'
    WHEN cost IS NULL THEN 'null_cost' WHEN disk_id <= 0 THEN 'bad_disk_id' WHEN speed <= 0 THEN 'bad_speed'
    WHEN free_space < 0 THEN 'bad_free_space' WHEN cost <= 0 THEN 'bad_cost' END AS rule
  FROM disk_requests WHERE action = 'insert')
WHERE rule IS NOT NULL
