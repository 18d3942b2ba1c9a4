WITH delivered AS (
    SELECT 'employee_feed' AS feed, file_date, count(*) AS n FROM employee_feed GROUP BY ALL
    UNION ALL SELECT 'timeframe_feed', file_date, count(*) FROM timeframe_feed GROUP BY ALL
    UNION ALL SELECT 'leave_feed', file_date, count(*) FROM leave_feed GROUP BY ALL
), firsts AS (
    SELECT feed,
           coalesce(min(file_date), min(min(file_date)) OVER (), DATE '2024-10-01') AS first_day
    FROM (VALUES ('employee_feed'), ('timeframe_feed'), ('leave_feed')) AS feeds(feed)
    LEFT JOIN (FROM delivered WHERE file_date <= '2024-10-01') USING (feed)
    GROUP BY feed
), due AS (
    SELECT feed,
           unnest(generate_series(first_day, DATE '2024-10-01', INTERVAL 1 DAY))::DATE AS due_day
    FROM firsts
), compared AS (
    SELECT due.feed, due_day, coalesce(max(n) FILTER (file_date = due_day), 0) AS row_count,
           median(n) FILTER (file_date < due_day) AS usual_rows
    FROM due
    LEFT JOIN delivered d ON d.feed = due.feed AND file_date BETWEEN due_day - 28 AND due_day
    GROUP BY ALL
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
               WHEN row_count * 3 < usual_rows THEN 'small'
               WHEN row_count > usual_rows * 3 THEN 'large'
               ELSE 'ok' END AS verdict
FROM compared
