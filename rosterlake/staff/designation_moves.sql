WITH kept AS (
    SELECT * FROM employment_history
    WHERE emp_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, start_date
        ORDER BY salary DESC NULLS LAST, designation DESC NULLS LAST) = 1
)
SELECT a.designation AS from_designation, b.designation AS to_designation, count(*) AS moves,
       count(DISTINCT a.emp_id) AS employees, avg(b.salary::BIGINT - a.salary) AS mean_salary_change
FROM kept b ASOF JOIN kept a ON b.emp_id = a.emp_id AND b.start_date > a.start_date
WHERE a.designation <> b.designation
GROUP BY ALL
