-- uses: active_employees
WITH delivered AS (
    SELECT emp_id, quota_year, file_date, max(leave_quota) AS leave_quota
    FROM quota_feed SEMI JOIN active_employees USING (emp_id)
    WHERE leave_quota >= 0 AND quota_year BETWEEN 2000 AND 2100
    GROUP BY ALL
)
SELECT *, if(row_number() OVER w = 1, 'grant', 'correction') AS entry_kind,
       max(leave_quota) OVER w AS quota_in_force
FROM delivered
WINDOW w AS (PARTITION BY emp_id, quota_year ORDER BY file_date)
QUALIFY leave_quota IS DISTINCT FROM lag(leave_quota) OVER w
