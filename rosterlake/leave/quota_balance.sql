-- uses: charged_days, year_quotas
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY leave_date) AS n
    FROM charged_days
    WHERE year(leave_date) = 2024
)
SELECT emp_id, leave_quota,
       count(*) FILTER (leave_date <= '2024-10-01') AS taken_days,
       count(*) FILTER (leave_date > '2024-10-01') AS booked_days,
       leave_quota - count(leave_date) AS days_left,
       taken_days / nullif(leave_quota, 0) * 100 AS used_percent,
       min(leave_date) FILTER (n > leave_quota) AS overdrawn_on
FROM numbered FULL JOIN year_quotas USING (emp_id)
GROUP BY emp_id, leave_quota
