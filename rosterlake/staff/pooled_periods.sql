-- The stored periods together with the valid delivered ones.
SELECT emp_id, nullif(designation, '') AS designation, start_date, end_date, salary
FROM employment_history
WHERE emp_id IS NOT NULL AND start_date IS NOT NULL
UNION ALL
SELECT try_cast(trim(emp_id, ' ') AS BIGINT), nullif(designation, ''),
       DATE '1970-01-01' + floor(start_date / 86400)::INTEGER,
       DATE '1970-01-01' + floor(end_date / 86400)::INTEGER,
       salary
FROM timeframe_feed
WHERE regexp_full_match(emp_id, ' *[0-9]{1,18} *')
  AND start_date BETWEEN -2208988800 AND 253402300799
  AND coalesce(end_date, 0) BETWEEN -2208988800 AND 253402300799
