-- Monday to Friday without holidays, in 2022 to 2024 and in every year that has leave.
-- uses: leave_votes
WITH calendar AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE
               AS work_day
    FROM (SELECT year(leave_date) AS y FROM leave_votes UNION FROM range(2022, 2025))
)
SELECT work_day FROM calendar
WHERE isodow(work_day) <= 5
  AND NOT EXISTS (FROM holiday_feed WHERE holiday_date = work_day AND reason <> '')
