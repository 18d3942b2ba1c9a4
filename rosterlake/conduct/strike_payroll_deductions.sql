-- uses: covering_periods, utc_messages
WITH paid AS (
    SELECT emp_id, d::DATE AS pay_day, coalesce(salary, 0) / 366 AS earned
    FROM generate_series(DATE '2024-09-01', DATE '2024-09-30', INTERVAL 1 DAY) calendar(d)
    JOIN covering_periods ON d::DATE BETWEEN start_date AND last_date
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, d ORDER BY start_date DESC, salary DESC NULLS LAST) = 1
), struck AS (
    SELECT emp_id, pay_day, earned, least(count(sender), 10) AS n
    FROM paid
    LEFT JOIN (FROM utc_messages WHERE flag)
        ON sender = emp_id AND sent_day BETWEEN pay_day - 31 AND pay_day
    GROUP BY emp_id, pay_day, earned
)
SELECT emp_id, (count(*) FILTER (n > 0))::INTEGER AS struck_days, sum(earned) AS gross_pay,
       sum(earned * (1 - pow(0.9, n))) AS deduction
FROM struck
GROUP BY emp_id
HAVING max(n) > 0
