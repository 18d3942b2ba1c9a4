-- uses: leave_days, working_days
WITH numbered AS (
    SELECT work_day, row_number() OVER (ORDER BY work_day)
               + year(work_day) - dense_rank() OVER (ORDER BY year(work_day)) AS n
    FROM working_days
), grouped AS (
    SELECT emp_id, leave_date, n - row_number() OVER (PARTITION BY emp_id ORDER BY n) AS spell
    FROM leave_days JOIN numbered ON leave_date = work_day
)
SELECT emp_id, min(leave_date) AS first_day, max(leave_date) AS last_day,
       count(*)::INTEGER AS working_days,
       (max(leave_date) - min(leave_date) + 1)::INTEGER AS calendar_days
FROM grouped
GROUP BY emp_id, spell
