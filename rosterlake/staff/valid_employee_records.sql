-- The employee feed's valid rows, by numeric id.
SELECT try_cast(trim(emp_id, ' ') AS BIGINT) AS emp_id, emp_name, age, file_date
FROM employee_feed
WHERE regexp_full_match(emp_id, ' *[0-9]{1,18} *') AND emp_name <> '' AND age BETWEEN 1 AND 99
