WITH periods AS (
    SELECT emp_id, start_date, end_date, count(*) AS copies,
           count(*) FILTER (status <> if(end_date IS NULL, 'ACTIVE', 'INACTIVE')) AS wrong,
           lead(start_date) OVER (
               PARTITION BY emp_id ORDER BY start_date, end_date NULLS LAST) AS next_start
    FROM employment_history
    WHERE emp_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY emp_id, start_date, end_date
)
SELECT emp_id, (sum(copies) - count(*))::BIGINT AS duplicates,
       count(*) FILTER (end_date < next_start) AS gaps,
       count(next_start) FILTER (end_date IS NULL OR end_date > next_start) AS overlaps_next,
       count(*) FILTER (end_date <= start_date) AS empty_periods,
       greatest(count(*) FILTER (end_date IS NULL) - 1, 0) AS extra_open,
       sum(wrong)::BIGINT AS wrong_status
FROM periods
GROUP BY emp_id
HAVING duplicates + gaps + overlaps_next + empty_periods + extra_open + wrong_status > 0
