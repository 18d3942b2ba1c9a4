-- uses: csv_records
SELECT file_path, fields[1]::BIGINT AS emp_id, fields[2]::DATE AS leave_date, fields[3] AS status
FROM csv_records
WHERE is_good AND file_path LIKE 'leave/%' AND fields[1] IS NOT NULL
  AND regexp_full_match(fields[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND try_cast(fields[2] AS DATE) >= DATE '0001-01-01'
