SELECT designation, count(DISTINCT emp_id) AS no_of_active_emp
FROM employment_history
WHERE start_date <= TIMESTAMP '2024-10-01 07:00:00'
  AND (end_date IS NULL OR end_date >= TIMESTAMP '2024-10-01 07:00:00')
GROUP BY designation
