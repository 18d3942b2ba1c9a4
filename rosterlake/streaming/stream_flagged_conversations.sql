-- uses: topic_messages
WITH paused AS (
    SELECT least(sender, receiver) AS person_a, greatest(sender, receiver) AS person_b,
           broker_time, flag,
           broker_time > lag(broker_time) OVER w + INTERVAL 30 MINUTE AS after_pause
    FROM topic_messages
    WINDOW w AS (
        PARTITION BY least(sender, receiver), greatest(sender, receiver) ORDER BY broker_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY person_a, person_b ORDER BY broker_time) AS conversation
    FROM paused
)
SELECT person_a, person_b, min(broker_time) AS started_at, max(broker_time) AS ended_at,
       count(*) AS messages, count(*) FILTER (flag) AS flagged
FROM numbered
GROUP BY person_a, person_b, conversation
HAVING bool_or(flag)
