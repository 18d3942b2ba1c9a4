-- uses: csv_records
SELECT file_path, fields[1] AS emp_id, fields[2] AS designation, fields[3]::BIGINT AS start_date,
       fields[4]::BIGINT AS end_date, fields[5]::INTEGER AS salary
FROM csv_records
WHERE is_good AND file_path LIKE 'timeframe/%'
