-- uses: topic_messages, utc_messages, open_periods
WITH strikes AS (
    SELECT sender, epoch(sent_at) AS sent_seconds FROM utc_messages WHERE flag
    UNION ALL
    SELECT try_cast(trim(sender, ' ') AS BIGINT), sent_seconds FROM topic_messages
    WHERE flag AND regexp_full_match(sender, ' *[0-9]{1,18} *')
), ticks AS (
    SELECT emp_id, max(salary) AS salary,
           unnest(generate_series(DATE '2024-10-01', DATE '2024-11-05', INTERVAL 7 DAY))::DATE
               AS run_date
    FROM open_periods
    GROUP BY emp_id
), counted AS (
    SELECT run_date, emp_id, salary, count(sender) AS n
    FROM ticks LEFT JOIN strikes ON sender = emp_id
        AND sent_seconds >= epoch(run_date - 31) AND sent_seconds < epoch(run_date + 1)
    GROUP BY ALL
)
SELECT run_date, emp_id,
       if(max(n) OVER (PARTITION BY emp_id ORDER BY run_date) >= 10, 10, n)::INTEGER
           AS num_of_strikes,
       salary * pow(0.9, num_of_strikes) AS current_salary,
       if(num_of_strikes = 10, 'INACTIVE', 'ACTIVE') AS status
FROM counted
