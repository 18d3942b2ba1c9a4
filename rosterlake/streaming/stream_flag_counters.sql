-- uses: topic_messages
WITH parties AS (
    SELECT unnest([sender, receiver]) AS person, unnest([true, false]) AS sent, broker_time
    FROM topic_messages
    WHERE flag
)
SELECT person, count(*) FILTER (sent) AS flagged_sent,
       count(*) FILTER (NOT sent) AS flagged_received, max(broker_time) AS last_flagged
FROM parties
GROUP BY person
