-- uses: leave_votes, working_days, year_quotas
WITH votes AS (
    SELECT * FROM leave_votes JOIN working_days ON leave_date = work_day
    WHERE year(leave_date) = 2024
), standing AS (
    SELECT emp_id, alert_date
    FROM (SELECT DISTINCT emp_id, file_date AS alert_date FROM votes) JOIN votes USING (emp_id)
    WHERE file_date <= alert_date
    GROUP BY emp_id, alert_date, leave_date
    HAVING sum(vote) > 0
)
SELECT emp_id, alert_date, count(*) AS leave_count, leave_quota
FROM standing JOIN year_quotas USING (emp_id)
GROUP BY emp_id, alert_date, leave_quota
HAVING leave_quota > 0 AND count(*) >= 0.8 * leave_quota
QUALIFY alert_date = min(alert_date) OVER (PARTITION BY emp_id)
