-- uses: covering_periods
WITH anniversaries AS (
    SELECT emp_id, hired, k, (hired + to_years(k::INTEGER))::DATE AS d
    FROM (SELECT emp_id, min(start_date) AS hired FROM covering_periods GROUP BY emp_id)
    JOIN range(1, 2025) steps(k) ON k <= 2024 - year(hired)
), judged AS (
    SELECT *, EXISTS (
        FROM covering_periods p
        WHERE p.emp_id = a.emp_id AND d BETWEEN start_date AND last_date) AS employed
    FROM anniversaries a
    WHERE d <= DATE '2024-10-01'
)
SELECT year(hired)::INTEGER AS hire_year, k::INTEGER AS years_since_hire, count(*) AS eligible,
       count(*) FILTER (employed) AS retained, avg(employed::INTEGER) AS retention_rate
FROM judged
GROUP BY ALL
