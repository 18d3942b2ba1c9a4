WITH uses AS (
    SELECT 'employee_feed.emp_id' AS used_in, try_cast(trim(emp_id, ' ') AS BIGINT) AS emp_id
    FROM employee_feed
    WHERE regexp_full_match(emp_id, ' *[0-9]{1,18} *')
    UNION ALL SELECT 'leave_feed.emp_id', emp_id FROM leave_feed
    UNION ALL SELECT 'quota_feed.emp_id', emp_id FROM quota_feed
    UNION ALL SELECT 'message_history.sender', sender FROM message_history
    UNION ALL SELECT 'message_history.receiver', receiver FROM message_history
    UNION ALL SELECT 'strike_state.sender', sender FROM strike_state
)
SELECT used_in, emp_id, count(*) AS row_count
FROM uses ANTI JOIN employment_history USING (emp_id)
WHERE emp_id IS NOT NULL
GROUP BY ALL
