-- uses: utc_messages
WITH RECURSIVE monthly AS (
    SELECT sender, date_trunc('month', sent_day)::DATE AS month_start, count(*) AS new_flags
    FROM utc_messages
    WHERE flag
    GROUP BY ALL
), replayed AS (
    SELECT sender, min(month_start) AS month_start, 0 AS opening_strikes,
           arg_min(new_flags, month_start) AS new_flags
    FROM monthly
    GROUP BY sender
    UNION ALL
    SELECT r.sender, last_day(r.month_start) + 1,
           if(opening_strikes + r.new_flags >= 10, 10,
              greatest(opening_strikes + r.new_flags - 1, 0))::INTEGER,
           coalesce(m.new_flags, 0)
    FROM replayed r
    LEFT JOIN monthly m ON m.sender = r.sender AND m.month_start = last_day(r.month_start) + 1
    WHERE last_day(r.month_start) < (SELECT max(sent_day) FROM utc_messages)
)
SELECT *, least(opening_strikes + new_flags, 10)::INTEGER AS closing_strikes,
       pow(0.9, closing_strikes) AS salary_factor,
       if(closing_strikes = 10, 'INACTIVE', 'ACTIVE') AS status
FROM replayed
