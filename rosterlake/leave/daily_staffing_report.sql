-- uses: leave_days, working_days, covering_periods
SELECT work_day, designation, count(DISTINCT p.emp_id) AS employed,
       count(DISTINCT l.emp_id) AS on_leave, employed - on_leave AS present
FROM working_days
JOIN covering_periods p ON work_day BETWEEN start_date AND last_date
LEFT JOIN leave_days l ON l.emp_id = p.emp_id AND leave_date = work_day
WHERE year(work_day) = 2024
GROUP BY work_day, designation
