-- uses: open_periods, utc_messages, strike_salary_run
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY sender ORDER BY sent_at, receiver, message) AS n
    FROM utc_messages
    WHERE flag AND sent_day >= '2024-08-31'
), stored AS (
    SELECT sender, max(num_of_strikes) AS stored_strikes FROM strike_state GROUP BY sender
)
SELECT sender AS emp_id, num_of_strikes, coalesce(stored_strikes >= 10, false) AS already_final,
       if(n <= 10, n, NULL)::INTEGER AS strike_no, receiver, sent_at, message,
       coalesce(n = 10 AND NOT already_final, false) AS reached_limit,
       if(num_of_strikes < 10, sent_day + 32, NULL) AS expires_on
FROM strike_salary_run LEFT JOIN stored USING (sender) LEFT JOIN counted USING (sender)
WHERE num_of_strikes > 0 AND sender IN (SELECT emp_id FROM open_periods)
