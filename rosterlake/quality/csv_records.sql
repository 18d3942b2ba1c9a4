-- The non-blank raw lines, split into fields and checked against their feed.
WITH feeds(feed, header, bits) AS (
    VALUES ('employee', 'name,age,emp_id', [0, 32, 0]),
           ('timeframe', 'emp_id,designation,start_date,end_date,salary', [0, 0, 64, 64, 32]),
           ('leave', 'emp_id,date,status', [64, 0, 0]),
           ('quota', 'emp_id,leave_quota,year', [64, 32, 32])
), split AS (
    SELECT file_path, bits, row_number() OVER w > 1 AS is_data,
           coalesce(lower(first_value(line_text) OVER w) = header, false) AS header_ok,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM csv_lines LEFT JOIN feeds ON feed = split_part(file_path, '/', 1)
    WHERE trim(line_text, ' ') <> ''
    WINDOW w AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT file_path, is_data, header_ok, fields,
       is_data AND header_ok AND len(fields) = len(bits) AND list_bool_and([
           bits[i] = 0 OR fields[i] IS NULL OR (
               regexp_full_match(fields[i], '[+-]?[0-9]+')
               AND if(bits[i] = 32, try_cast(fields[i] AS INTEGER),
                      try_cast(fields[i] AS BIGINT)) IS NOT NULL)
           FOR i IN range(1, len(bits) + 1)]) AS is_good
FROM split
