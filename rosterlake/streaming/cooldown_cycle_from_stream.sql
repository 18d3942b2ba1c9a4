-- Steps through each employee's strikes one at a time, until the tenth.
-- uses: broker_clock_flag_stream, judged_records, open_periods
WITH RECURSIVE strikes AS MATERIALIZED (
    SELECT try_cast(trim(sender, ' ') AS BIGINT) AS emp_id,
           make_timestamp(sent_seconds * 1000000)::DATE AS struck_on,
           row_number() OVER (PARTITION BY emp_id ORDER BY sent_seconds) AS i
    FROM broker_clock_flag_stream
    WHERE flag AND regexp_full_match(sender, ' *[0-9]{1,18} *')
), stepped AS (
    SELECT *, 1::BIGINT AS n FROM strikes WHERE i = 1
    UNION ALL
    SELECT s.*, greatest(n - date_diff('month', p.struck_on, s.struck_on), 0) + 1
    FROM stepped p JOIN strikes s ON s.emp_id = p.emp_id AND s.i = p.i + 1
    WHERE n < 10
), latest AS (
    SELECT *,
           date_diff('month', struck_on, (SELECT max(broker_time) FROM judged_records)) + 1 AS idle
    FROM stepped
    QUALIFY i = max(i) OVER (PARTITION BY emp_id)
), standings AS (
    SELECT emp_id, actual_salary, if(n = 10, 10, greatest(n - idle, 0))::INTEGER AS k,
           if(n = 10, struck_on, NULL) AS end_date
    FROM (SELECT emp_id, max(salary)::BIGINT AS actual_salary FROM open_periods GROUP BY emp_id)
    LEFT JOIN latest USING (emp_id)
)
SELECT emp_id, actual_salary,
       if(k >= 1, actual_salary * pow(0.9, 1), NULL) AS strike1,
       if(k >= 2, actual_salary * pow(0.9, 2), NULL) AS strike2,
       if(k >= 3, actual_salary * pow(0.9, 3), NULL) AS strike3,
       if(k >= 4, actual_salary * pow(0.9, 4), NULL) AS strike4,
       if(k >= 5, actual_salary * pow(0.9, 5), NULL) AS strike5,
       if(k >= 6, actual_salary * pow(0.9, 6), NULL) AS strike6,
       if(k >= 7, actual_salary * pow(0.9, 7), NULL) AS strike7,
       if(k >= 8, actual_salary * pow(0.9, 8), NULL) AS strike8,
       if(k >= 9, actual_salary * pow(0.9, 9), NULL) AS strike9,
       if(k >= 10, actual_salary * pow(0.9, 10), NULL) AS strike10,
       actual_salary * pow(0.9, k) AS current_salary, k AS num_of_strikes,
       if(k = 10, 'INACTIVE', 'ACTIVE') AS status, end_date
FROM standings
