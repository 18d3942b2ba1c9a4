-- uses: active_employees
WITH judged AS (
    SELECT 'employee_feed' AS feed, file_date, CASE
        WHEN regexp_full_match(emp_id, ' *[0-9]{1,18} *') IS NOT TRUE THEN 'bad_id'
        WHEN coalesce(emp_name, '') = '' THEN 'no_name'
        WHEN coalesce(age, 0) NOT BETWEEN 1 AND 99 THEN 'bad_age' END AS fault
    FROM employee_feed
    UNION ALL
    SELECT 'timeframe_feed', file_date, CASE
        WHEN regexp_full_match(emp_id, ' *[0-9]{1,18} *') IS NOT TRUE THEN 'bad_id'
        WHEN start_date IS NULL OR least(start_date, end_date) < -2208988800
            OR greatest(start_date, end_date) > 253402300799 THEN 'bad_date' END
    FROM timeframe_feed
    UNION ALL
    SELECT 'holiday_feed', file_date, CASE
        WHEN holiday_date IS NULL THEN 'bad_date'
        WHEN coalesce(reason, '') = '' THEN 'no_reason' END
    FROM holiday_feed
    UNION ALL
    SELECT 'leave_feed', file_date, CASE
        WHEN emp_id IS NULL THEN 'bad_id'
        WHEN (regexp_full_match(leave_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              AND try_cast(leave_date AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_date'
        WHEN coalesce(status, '') NOT IN ('ACTIVE', 'CANCELLED') THEN 'bad_status'
        WHEN emp_id NOT IN (FROM active_employees) THEN 'not_active' END
    FROM leave_feed
    UNION ALL
    SELECT 'quota_feed', file_date, CASE
        WHEN emp_id IS NULL THEN 'bad_id'
        WHEN coalesce(leave_quota, -1) < 0 THEN 'bad_quota'
        WHEN coalesce(quota_year, 0) NOT BETWEEN 2000 AND 2100 THEN 'bad_year'
        WHEN emp_id NOT IN (FROM active_employees) THEN 'not_active' END
    FROM quota_feed
)
SELECT feed, date_trunc('month', file_date)::DATE AS month_start, coalesce(fault, 'ok') AS verdict,
       count(*) AS row_count
FROM judged
GROUP BY ALL
