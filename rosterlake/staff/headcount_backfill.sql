-- uses: covering_periods
SELECT d::DATE AS report_day, designation, count(DISTINCT emp_id) AS no_of_active_emp
FROM generate_series(DATE '2020-01-01', DATE '2024-10-01', INTERVAL 1 DAY) calendar(d)
JOIN covering_periods ON d::DATE BETWEEN start_date AND last_date
GROUP BY ALL
