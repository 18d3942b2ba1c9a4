-- uses: valid_employee_records
WITH delivered AS (
    SELECT * FROM valid_employee_records
    QUALIFY row_number() OVER (PARTITION BY emp_id, file_date ORDER BY age DESC, emp_name DESC) = 1
), changed AS (
    SELECT * FROM delivered
    WINDOW w AS (PARTITION BY emp_id ORDER BY file_date)
    QUALIFY emp_name IS DISTINCT FROM lag(emp_name) OVER w OR age IS DISTINCT FROM lag(age) OVER w
)
SELECT emp_id, (row_number() OVER w)::INTEGER AS version_no, file_date, emp_name, age,
       if(row_number() OVER w = 1, 'insert', 'update') AS change_kind
FROM changed
WINDOW w AS (PARTITION BY emp_id ORDER BY file_date)
