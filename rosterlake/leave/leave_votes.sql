-- The valid leave rows: 1 for an application, -1 for a cancellation.
SELECT emp_id, try_cast(f.leave_date AS DATE) AS leave_date, status, file_date,
       if(status = 'ACTIVE', 1, -1) AS vote
FROM leave_feed f
WHERE emp_id IS NOT NULL AND status IN ('ACTIVE', 'CANCELLED')
  AND regexp_full_match(f.leave_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND try_cast(f.leave_date AS DATE) >= DATE '0001-01-01'
