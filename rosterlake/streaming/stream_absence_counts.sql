-- uses: leave_votes
SELECT leave_date, count(*) FILTER (votes > 0) AS on_leave,
       count(*) FILTER (votes <= 0) AS cancelled
FROM (SELECT emp_id, leave_date, sum(vote) AS votes FROM leave_votes GROUP BY ALL)
GROUP BY leave_date
