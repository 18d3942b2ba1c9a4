-- uses: utc_messages, covering_periods
WITH held AS (
    SELECT emp_id, sent_day, designation
    FROM (SELECT DISTINCT sent_day FROM utc_messages)
    JOIN covering_periods ON sent_day BETWEEN start_date AND last_date
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, sent_day
        ORDER BY start_date DESC, salary DESC NULLS LAST, designation DESC NULLS LAST) = 1
)
SELECT s.designation AS sender_designation, r.designation AS receiver_designation,
       count(*) AS messages, count(*) FILTER (flag) AS flagged, avg(flag::INTEGER) AS flag_rate
FROM utc_messages m
LEFT JOIN held s ON s.emp_id = sender AND s.sent_day = m.sent_day
LEFT JOIN held r ON r.emp_id = receiver AND r.sent_day = m.sent_day
GROUP BY ALL
