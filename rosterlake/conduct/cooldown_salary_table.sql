-- uses: open_periods, utc_messages
WITH RECURSIVE monthly AS (
    SELECT sender, date_trunc('month', sent_day)::DATE AS month_start, count(*) AS new_flags
    FROM utc_messages
    WHERE flag AND sent_day <= '2024-10-01'
    GROUP BY ALL
), replayed AS (
    SELECT emp_id, max(salary)::BIGINT AS actual_salary, 0 AS n,
           (SELECT coalesce(min(month_start), '2024-10-01') FROM monthly) AS next_month
    FROM open_periods
    GROUP BY emp_id
    UNION ALL
    SELECT emp_id, actual_salary,
           if(n = 10, 10, least(greatest(n - 1, 0) + coalesce(new_flags, 0), 10))::INTEGER,
           last_day(next_month) + 1
    FROM replayed LEFT JOIN monthly ON sender = emp_id AND month_start = next_month
    WHERE next_month <= '2024-10-01'
)
SELECT emp_id, actual_salary,
       if(n >= 1, actual_salary * pow(0.9, 1), NULL) AS strike1,
       if(n >= 2, actual_salary * pow(0.9, 2), NULL) AS strike2,
       if(n >= 3, actual_salary * pow(0.9, 3), NULL) AS strike3,
       if(n >= 4, actual_salary * pow(0.9, 4), NULL) AS strike4,
       if(n >= 5, actual_salary * pow(0.9, 5), NULL) AS strike5,
       if(n >= 6, actual_salary * pow(0.9, 6), NULL) AS strike6,
       if(n >= 7, actual_salary * pow(0.9, 7), NULL) AS strike7,
       if(n >= 8, actual_salary * pow(0.9, 8), NULL) AS strike8,
       if(n >= 9, actual_salary * pow(0.9, 9), NULL) AS strike9,
       if(n >= 10, actual_salary * pow(0.9, 10), NULL) AS strike10,
       actual_salary * pow(0.9, n) AS current_salary, n AS num_of_strikes,
       if(n = 10, 'INACTIVE', 'ACTIVE') AS status
FROM replayed
WHERE next_month = '2024-11-01'
