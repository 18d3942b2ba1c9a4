-- The history rows of running employments.
SELECT * FROM employment_history WHERE status = 'ACTIVE' AND end_date IS NULL AND emp_id IS NOT NULL
