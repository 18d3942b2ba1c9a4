-- The days that were applied for more often than cancelled.
-- uses: leave_votes
SELECT emp_id, leave_date FROM leave_votes GROUP BY emp_id, leave_date HAVING sum(vote) > 0
