-- uses: quota_overuse_report
SELECT emp_id, 2024 AS alert_year,
       'Dear Manager, Employee with ID ' || emp_id || ' has used '
           || floor(leave_count * 10000 / leave_quota + 0.5) / 100
           || ' % of their leave quota in 2024.' AS message
FROM quota_overuse_report
WHERE emp_id NOT IN (SELECT emp_id FROM alert_ledger WHERE alert_year = 2024)
