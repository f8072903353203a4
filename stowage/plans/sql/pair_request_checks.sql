-- First broken rule of each distinct pair request, file half first.
SELECT seq, rule FROM (
  SELECT DISTINCT seq, CASE WHEN file_id IS NULL THEN 'null_file_id' WHEN file_type IS NULL THEN 'null_file_type'
    WHEN size IS NULL THEN 'null_size' WHEN file_id <= 0 THEN 'bad_file_id' WHEN size < 0 THEN 'bad_size'
    WHEN disk_id IS NULL THEN 'null_disk_id' WHEN company IS NULL THEN 'null_company'
    WHEN speed IS NULL THEN 'null_speed' WHEN free_space IS NULL THEN 'null_free_space'
    WHEN cost IS NULL THEN 'null_cost' WHEN disk_id <= 0 THEN 'bad_disk_id' WHEN speed <= 0 THEN 'bad_speed'
    WHEN free_space < 0 THEN 'bad_free_space' WHEN cost <= 0 THEN 'bad_cost' END AS rule
  FROM pair_requests)
WHERE rule IS NOT NULL
