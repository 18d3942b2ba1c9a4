-- uses: open_periods, charged_days, year_quotas, working_days
WITH staff AS (
    SELECT emp_id, designation, salary, (
        SELECT count(*) FROM charged_days c
        WHERE c.emp_id = p.emp_id AND leave_date BETWEEN '2024-01-01' AND '2024-10-01') AS taken
    FROM open_periods p
    QUALIFY 1 = row_number() OVER (
        PARTITION BY emp_id ORDER BY start_date DESC, salary DESC, designation DESC)
), owed AS (
    SELECT *, if(leave_quota > taken, leave_quota - taken, 0) AS untaken
    FROM staff LEFT JOIN year_quotas USING (emp_id)
)
SELECT designation, count(*) AS employees, count(*) - count(leave_quota) AS without_quota,
       sum(untaken)::BIGINT AS untaken_days,
       sum(untaken * if(salary > 0, salary, 0)::DOUBLE)
           / (SELECT count(*) FROM working_days WHERE year(work_day) = 2024) AS liability
FROM owed
GROUP BY designation
