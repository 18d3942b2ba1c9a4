-- uses: topic_messages, utc_messages
WITH appended AS (
    SELECT sender, sent_day, flag FROM utc_messages
    UNION ALL
    SELECT trim(sender, ' ')::BIGINT, DATE '1970-01-01' + floor(sent_seconds / 86400)::INTEGER, flag
    FROM topic_messages
    WHERE regexp_full_match(sender, ' *[0-9]{1,18} *')
      AND regexp_full_match(receiver, ' *[0-9]{1,18} *')
      AND sent_seconds BETWEEN -2208988800 AND 253402300799
)
SELECT sent_day, count(*) AS messages, count(*) FILTER (flag) AS flagged,
       count(DISTINCT sender) AS senders
FROM appended
GROUP BY sent_day
