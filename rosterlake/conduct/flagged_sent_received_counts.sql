-- uses: utc_messages
WITH parties AS (
    SELECT sender AS emp_id, true AS sent, sent_day FROM utc_messages WHERE flag
    UNION ALL
    SELECT receiver, false, sent_day FROM utc_messages WHERE flag
)
SELECT emp_id, count(*) FILTER (sent) AS sent_total, count(*) FILTER (NOT sent) AS received_total,
       count(*) FILTER (sent AND sent_day >= '2024-08-31') AS sent_recent,
       count(*) FILTER (NOT sent AND sent_day >= '2024-08-31') AS received_recent
FROM parties
GROUP BY emp_id
