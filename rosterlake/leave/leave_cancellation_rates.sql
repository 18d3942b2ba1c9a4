-- uses: leave_requests
SELECT date_trunc('month', leave_date)::DATE AS month_start,
       CASE WHEN leave_date < filed_on THEN 'late' WHEN leave_date - filed_on <= 7 THEN 'week'
            WHEN leave_date - filed_on <= 31 THEN 'month' ELSE 'longer' END AS notice_band,
       count(*) AS requests,
       count(*) FILTER (r.cancelled) AS cancelled,
       avg(r.cancelled::INTEGER) AS cancel_rate
FROM leave_requests r
GROUP BY ALL
