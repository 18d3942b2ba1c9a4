-- uses: charged_days, working_days, active_employees
WITH taken AS (
    SELECT emp_id, year(leave_date)::INTEGER AS leave_year, count(*) AS potential_leaves
    FROM charged_days SEMI JOIN active_employees USING (emp_id)
    GROUP BY ALL
), available AS (
    SELECT year(work_day)::INTEGER AS leave_year, count(*)::INTEGER AS total
    FROM working_days
    GROUP BY ALL
)
SELECT emp_id, leave_year, potential_leaves, total AS working_days
FROM taken JOIN available USING (leave_year)
WHERE potential_leaves > 0.08 * total
