-- uses: leave_votes, leave_days
WITH reported AS (
    SELECT emp_id, leave_date FROM leave_votes
    WHERE file_date <= last_day(leave_date) + 1
    GROUP BY emp_id, leave_date
    HAVING sum(vote) > 0
)
SELECT date_trunc('month', leave_date)::DATE AS month_start,
       count(r.emp_id) AS reported_days,
       count(*) FILTER (r.emp_id IS NULL) AS added_days,
       count(*) FILTER (f.emp_id IS NULL) AS withdrawn_days,
       count(f.emp_id) AS final_days
FROM reported r FULL JOIN leave_days f USING (emp_id, leave_date)
GROUP BY ALL
