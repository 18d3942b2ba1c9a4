-- uses: database_quota_merge, active_employees
SELECT * FROM database_quota_merge SEMI JOIN active_employees USING (emp_id)
