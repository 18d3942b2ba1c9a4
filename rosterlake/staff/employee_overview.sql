-- uses: open_periods, charged_days, year_quotas, utc_messages
WITH held AS (
    SELECT * FROM open_periods
    QUALIFY row_number() OVER (
        PARTITION BY emp_id
        ORDER BY start_date DESC NULLS LAST, salary DESC NULLS LAST, designation DESC NULLS LAST
    ) = 1
), recent AS (
    SELECT * FROM utc_messages WHERE flag AND sent_day >= '2024-08-31'
), described AS (
    SELECT emp_id, designation, salary,
           (SELECT count(*) FROM charged_days c
            WHERE c.emp_id = h.emp_id
              AND leave_date BETWEEN '2024-01-01' AND '2024-10-01') AS leave_count,
           (SELECT q.leave_quota FROM year_quotas q WHERE q.emp_id = h.emp_id) AS leave_quota,
           EXISTS (FROM alert_ledger a WHERE a.emp_id = h.emp_id AND alert_year = 2024) AS alerted,
           (SELECT count(*) FROM recent WHERE sender = emp_id) AS flags_sent,
           (SELECT count(*) FROM recent WHERE receiver = emp_id) AS flags_received
    FROM held h
)
SELECT *, salary * pow(0.9, least(flags_sent, 10)) AS current_salary FROM described
