-- uses: topic_messages, utc_messages, open_periods
WITH strikes AS (
    SELECT sender FROM utc_messages WHERE flag AND sent_day BETWEEN '2024-08-31' AND '2024-10-01'
    UNION ALL
    SELECT try_cast(trim(sender, ' ') AS BIGINT) FROM topic_messages
    WHERE flag AND regexp_full_match(sender, ' *[0-9]{1,18} *')
      AND sent_seconds >= epoch(DATE '2024-08-31') AND sent_seconds < epoch(DATE '2024-10-02')
)
SELECT emp_id, least(count(sender), 10)::INTEGER AS num_of_strikes,
       salary * pow(0.9, num_of_strikes) AS current_salary,
       if(num_of_strikes = 10, 'INACTIVE', 'ACTIVE') AS status
FROM (SELECT emp_id, max(salary) AS salary FROM open_periods GROUP BY emp_id)
LEFT JOIN strikes ON sender = emp_id
GROUP BY emp_id, salary
