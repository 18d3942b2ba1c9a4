-- uses: charged_days, working_days, active_employees
SELECT emp_id, count(*) AS upcoming_leaves
FROM charged_days SEMI JOIN active_employees USING (emp_id)
WHERE leave_date BETWEEN '2024-10-01' AND '2024-12-31'
GROUP BY emp_id
HAVING count(*) > (
    SELECT 0.08 * count(*) FROM working_days WHERE work_day BETWEEN '2024-10-01' AND '2024-12-31')
