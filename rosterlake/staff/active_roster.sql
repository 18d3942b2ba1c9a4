-- uses: covering_periods, valid_employee_records
WITH held AS (
    SELECT * FROM covering_periods
    WHERE DATE '2024-07-01' BETWEEN start_date AND last_date
    QUALIFY row_number() OVER (
        PARTITION BY emp_id
        ORDER BY start_date DESC, salary DESC NULLS LAST, designation DESC NULLS LAST) = 1
), known AS (
    SELECT * FROM valid_employee_records
    WHERE file_date <= DATE '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY emp_id ORDER BY file_date DESC, age DESC, emp_name DESC) = 1
)
SELECT emp_id, emp_name, age, designation, start_date, salary
FROM held LEFT JOIN known USING (emp_id)
