-- uses: leave_days, covering_periods
SELECT emp_id, leave_date,
       CASE WHEN count(start_date) = 0 THEN 'never_employed'
            WHEN min(start_date) > leave_date THEN 'before_hire'
            WHEN max(last_date) < leave_date THEN 'after_exit'
            ELSE 'in_gap' END AS finding
FROM leave_days LEFT JOIN covering_periods USING (emp_id)
GROUP BY emp_id, leave_date
HAVING count(*) FILTER (leave_date BETWEEN start_date AND last_date) = 0
