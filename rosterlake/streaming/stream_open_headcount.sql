-- uses: pooled_periods
WITH latest AS (
    SELECT * FROM pooled_periods
    QUALIFY row_number() OVER (
        PARTITION BY emp_id
        ORDER BY start_date DESC, end_date DESC NULLS FIRST, salary DESC NULLS LAST,
                 designation DESC NULLS LAST) = 1
)
SELECT designation, count(*) AS employees, coalesce(sum(salary), 0)::BIGINT AS salary_sum
FROM latest
WHERE end_date IS NULL
GROUP BY designation
