SELECT holiday_date, max(reason) AS reason, year(holiday_date)::INTEGER AS leave_year
FROM holiday_feed
WHERE holiday_date IS NOT NULL AND reason <> ''
GROUP BY holiday_date
