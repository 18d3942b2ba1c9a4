-- uses: leave_days, working_days
SELECT emp_id, year(leave_date)::INTEGER AS leave_year,
       count(work_day) AS charged_days,
       count(*) FILTER (isodow(leave_date) > 5) AS weekend_days,
       count(*) FILTER (isodow(leave_date) <= 5 AND work_day IS NULL) AS holiday_days
FROM leave_days LEFT JOIN working_days ON leave_date = work_day
GROUP BY ALL
