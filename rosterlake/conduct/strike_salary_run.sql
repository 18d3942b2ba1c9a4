-- uses: open_periods, utc_messages
WITH people AS (
    SELECT sender, max(actual_salary) AS actual_salary, max(num_of_strikes) >= 10 AS is_out,
           make_timestamp(epoch_us(min(load_time))) AS load_time
    FROM strike_state
    WHERE sender IS NOT NULL
    GROUP BY sender
    UNION ALL
    SELECT emp_id, max(salary), false, TIMESTAMP '2024-10-01 07:00:00'
    FROM open_periods ANTI JOIN strike_state ON emp_id = sender
    GROUP BY emp_id
), counted AS (
    SELECT *, if(is_out, 10, (
        SELECT least(count(*), 10) FROM utc_messages m
        WHERE m.sender = p.sender AND flag AND sent_day >= '2024-08-31'
          AND m.sender IN (SELECT emp_id FROM open_periods)))::INTEGER AS n
    FROM people p
)
SELECT sender, actual_salary,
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
       actual_salary * pow(0.9, n) AS current_salary, n AS num_of_strikes, load_time
FROM counted
