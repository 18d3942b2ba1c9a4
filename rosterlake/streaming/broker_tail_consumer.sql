-- uses: topic_messages
SELECT * EXCLUDE (broker_time) FROM topic_messages m
WHERE topic_offset > ALL (
    SELECT t.topic_offset FROM message_topic t
    WHERE t.topic_partition = m.topic_partition AND epoch(t.broker_time) < epoch(DATE '2024-08-31'))
