-- uses: pooled_periods
WITH best AS (
    SELECT * FROM pooled_periods
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, start_date
        ORDER BY end_date DESC NULLS FIRST, salary DESC NULLS LAST, designation DESC NULLS LAST) = 1
), closed AS (
    SELECT * REPLACE (coalesce(lead(start_date) OVER w, end_date) AS end_date)
    FROM best
    WINDOW w AS (PARTITION BY emp_id ORDER BY start_date)
)
SELECT *, if(end_date IS NULL, 'ACTIVE', 'INACTIVE') AS status
FROM closed
WHERE end_date IS DISTINCT FROM start_date
