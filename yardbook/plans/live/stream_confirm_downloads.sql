SELECT attempt_id, a.file_name, make_timestamp(epoch_us(a.attempted_at)) AS attempted_at,
       delivery_id, make_timestamp(epoch_us(f.landed_at)) AS landed_at
FROM download_attempts a
LEFT JOIN report_files f
  ON f.file_name = a.file_name
 AND epoch_us(f.landed_at) - epoch_us(a.attempted_at) BETWEEN 0 AND 30000000
WHERE outcome = 'saved'
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY f.landed_at, delivery_id) = 1
