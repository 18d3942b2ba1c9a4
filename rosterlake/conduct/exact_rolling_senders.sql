-- The exact numbers that approx_rolling_senders estimates.
-- uses: utc_messages
WITH calendar AS (
    SELECT unnest(generate_series(min(sent_day), max(sent_day), INTERVAL 1 DAY))::DATE AS report_day
    FROM utc_messages
)
SELECT report_day, count(sender) AS messages, count(DISTINCT sender) AS senders,
       count(DISTINCT sender) FILTER (flag) AS flagged_senders
FROM calendar LEFT JOIN utc_messages ON sent_day BETWEEN report_day - 31 AND report_day
GROUP BY report_day
