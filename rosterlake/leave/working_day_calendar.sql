-- uses: working_days
WITH kinds AS (
    SELECT d::DATE AS calendar_date, work_day,
           CASE WHEN isodow(d) > 5 THEN 'weekend' WHEN work_day IS NULL THEN 'holiday'
                ELSE 'working' END AS day_kind
    FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) calendar(d)
    LEFT JOIN working_days ON work_day = d::DATE
)
SELECT a.calendar_date, a.day_kind,
       (count(*) FILTER (b.work_day <= a.calendar_date))::INTEGER AS working_days_elapsed,
       (count(*) FILTER (b.work_day >= a.calendar_date))::INTEGER AS working_days_left
FROM kinds a JOIN kinds b ON year(a.calendar_date) = year(b.calendar_date)
GROUP BY ALL
