-- uses: leave_votes, working_days
WITH runs AS (
    SELECT make_date(2024, m, 1) AS run_date FROM range(1, 11) calendar(m)
), standing AS (
    SELECT emp_id, run_date
    FROM leave_votes
    JOIN working_days ON leave_date = work_day
    JOIN runs ON file_date <= run_date AND leave_date BETWEEN '2024-01-01' AND run_date
    GROUP BY emp_id, run_date, leave_date
    HAVING sum(vote) > 0
), quotas AS (
    SELECT emp_id, run_date, max(leave_quota) AS leave_quota
    FROM quota_feed JOIN runs ON file_date <= run_date
    WHERE quota_year = 2024 AND leave_quota > 0
    GROUP BY ALL
)
SELECT emp_id, run_date, count(*) AS leave_count, leave_quota
FROM standing JOIN quotas USING (emp_id, run_date)
GROUP BY emp_id, run_date, leave_quota
HAVING count(*) > 0.8 * leave_quota
QUALIFY run_date = min(run_date) OVER (PARTITION BY emp_id)
