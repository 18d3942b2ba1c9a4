-- uses: charged_days, year_quotas, active_employees
SELECT emp_id, count(*) AS leave_count, leave_quota, count(*) / leave_quota * 100 AS used_percent
FROM charged_days JOIN year_quotas USING (emp_id) SEMI JOIN active_employees USING (emp_id)
WHERE leave_date BETWEEN '2024-01-01' AND '2024-10-01' AND leave_quota > 0
GROUP BY emp_id, leave_quota
HAVING count(*) >= 0.8 * leave_quota
