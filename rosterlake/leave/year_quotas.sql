-- Each employee's highest valid quota for 2024.
SELECT emp_id, max(leave_quota) AS leave_quota
FROM quota_feed
WHERE emp_id IS NOT NULL AND quota_year = 2024 AND leave_quota >= 0
GROUP BY emp_id
