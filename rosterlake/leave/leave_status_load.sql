-- uses: leave_votes, active_employees
WITH decided AS (
    SELECT emp_id, leave_date, if(sum(vote) > 0, 'ACTIVE', 'CANCELLED') AS status
    FROM leave_votes SEMI JOIN active_employees USING (emp_id)
    GROUP BY emp_id, leave_date
)
SELECT emp_id, leave_date, status, max(file_date) AS ingest_date
FROM decided JOIN leave_votes USING (emp_id, leave_date, status)
GROUP BY ALL
