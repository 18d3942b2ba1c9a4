-- uses: covering_periods
WITH paid AS (
    SELECT d, emp_id, designation, salary
    FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) calendar(d)
    JOIN covering_periods ON d::DATE BETWEEN start_date AND last_date
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, d
        ORDER BY start_date DESC, salary DESC NULLS LAST, designation DESC NULLS LAST) = 1
)
SELECT date_trunc('month', d)::DATE AS month_start, designation,
       count(DISTINCT emp_id) AS employees, count(*) AS employee_days,
       sum(coalesce(salary, 0)) / 366 AS salary_cost
FROM paid
GROUP BY ALL
