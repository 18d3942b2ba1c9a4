-- The exact numbers that approx_headcount_rollup estimates.
-- uses: covering_periods
SELECT ['both', 'year', 'designation', 'total'][grouping(report_year, designation) + 1]
           AS rollup_level,
       report_year, designation, count(DISTINCT emp_id) AS employees
FROM range(1, 2025) calendar(report_year)
JOIN covering_periods ON report_year BETWEEN year(start_date) AND year(last_date)
WHERE start_date <= DATE '2024-10-01'
GROUP BY CUBE (report_year, designation)
HAVING count(*) > 0
