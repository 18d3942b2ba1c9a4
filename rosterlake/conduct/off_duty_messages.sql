-- uses: utc_messages, covering_periods, leave_days
WITH judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (
            FROM covering_periods
            WHERE emp_id = sender AND sent_day BETWEEN start_date AND last_date) THEN 'not_employed'
        WHEN EXISTS (
            FROM leave_days WHERE emp_id = sender AND leave_date = sent_day) THEN 'on_leave'
        END AS situation
    FROM utc_messages
)
SELECT sender, situation, count(*) AS messages, count(*) FILTER (flag) AS flagged,
       max(sent_at) AS last_sent
FROM judged
WHERE situation IS NOT NULL
GROUP BY ALL
