-- Every day ever applied for, with its first filing and its outcome.
-- uses: leave_votes
SELECT emp_id, leave_date, min(file_date) FILTER (vote = 1) AS filed_on, sum(vote) <= 0 AS cancelled
FROM leave_votes
GROUP BY emp_id, leave_date
HAVING max(vote) = 1
