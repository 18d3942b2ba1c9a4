-- uses: utc_messages
WITH pairs AS (
    SELECT sender, receiver, count(*) AS messages, count(*) FILTER (flag) AS flagged,
           count(DISTINCT sent_day) FILTER (flag) AS flagged_days,
           min(sent_at) FILTER (flag) AS first_flagged, max(sent_at) FILTER (flag) AS last_flagged
    FROM utc_messages
    WHERE sender <> receiver
    GROUP BY ALL
)
SELECT p.*, coalesce(back.flagged, 0) AS flagged_back
FROM pairs p LEFT JOIN pairs back ON back.sender = p.receiver AND back.receiver = p.sender
WHERE p.flagged_days >= 3
