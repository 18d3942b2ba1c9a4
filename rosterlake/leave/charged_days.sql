-- The leave days that fall on working days.
-- uses: leave_days, working_days
SELECT emp_id, leave_date FROM leave_days JOIN working_days ON leave_date = work_day
