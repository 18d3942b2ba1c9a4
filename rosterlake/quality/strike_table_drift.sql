-- uses: open_periods
WITH tracked AS (
    SELECT sender, count(*) AS stored_rows, max(actual_salary) AS tracked_salary,
           max(num_of_strikes) AS num_of_strikes
    FROM strike_state
    WHERE sender IS NOT NULL
    GROUP BY sender
), employed AS (
    SELECT emp_id AS employee, max(salary) AS open_salary FROM open_periods GROUP BY emp_id
)
SELECT coalesce(sender, employee) AS emp_id,
       CASE WHEN sender IS NULL THEN 'untracked'
            WHEN employee IS NOT NULL AND num_of_strikes >= 10 THEN 'not_deactivated'
            WHEN employee IS NULL AND num_of_strikes < 10 THEN 'has_left'
            WHEN employee IS NOT NULL AND tracked_salary IS DISTINCT FROM open_salary
                THEN 'stale_salary'
            WHEN stored_rows > 1 THEN 'tracked_twice' END AS finding,
       num_of_strikes, tracked_salary, open_salary
FROM tracked FULL JOIN employed ON sender = employee
WHERE finding IS NOT NULL
