-- The history rows that cover a day, each with the last day that it covers.
SELECT emp_id, designation, salary, start_date, end_date,
       coalesce(end_date - 1, DATE '9999-12-31') AS last_date
FROM employment_history
WHERE emp_id IS NOT NULL AND start_date IS NOT NULL AND (end_date IS NULL OR end_date > start_date)
