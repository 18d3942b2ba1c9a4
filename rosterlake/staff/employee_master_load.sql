-- uses: valid_employee_records
SELECT * FROM valid_employee_records
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY file_date DESC, age DESC, emp_name DESC) = 1
