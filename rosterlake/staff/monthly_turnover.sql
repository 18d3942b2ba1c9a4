-- uses: covering_periods
WITH entries AS (
    SELECT DISTINCT emp_id, start_date AS d FROM covering_periods p
    WHERE NOT EXISTS (
        FROM covering_periods o
        WHERE o.emp_id = p.emp_id AND p.start_date - 1 BETWEEN o.start_date AND o.last_date)
), departures AS (
    SELECT DISTINCT emp_id, end_date AS d FROM covering_periods p
    WHERE end_date IS NOT NULL AND NOT EXISTS (
        FROM covering_periods o
        WHERE o.emp_id = p.emp_id AND p.end_date BETWEEN o.start_date AND o.last_date)
), changes AS (
    SELECT d, if(d = min(d) OVER (PARTITION BY emp_id), 'hire', 'rehire') AS kind FROM entries
    UNION ALL
    SELECT d, 'exit' FROM departures
), monthly AS (
    SELECT date_trunc('month', d)::DATE AS month_start,
           count(*) FILTER (kind = 'hire') AS hires,
           count(*) FILTER (kind = 'rehire') AS rehires,
           count(*) FILTER (kind = 'exit') AS exits
    FROM changes
    GROUP BY ALL
)
SELECT *, (sum(hires + rehires - exits) OVER (ORDER BY month_start))::BIGINT AS closing_headcount
FROM monthly
