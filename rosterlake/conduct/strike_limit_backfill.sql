-- uses: utc_messages
WITH counted AS (
    SELECT sender, d, count(*) AS n
    FROM (SELECT sender, sent_day + unnest(range(32))::INTEGER AS d FROM utc_messages WHERE flag)
    GROUP BY ALL
)
SELECT sender, max(n) AS peak_count, first(d ORDER BY n DESC, d) AS peak_day,
       min(d) FILTER (n >= 10) AS limit_day
FROM counted
GROUP BY sender
