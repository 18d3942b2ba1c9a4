SELECT topic_partition, topic_offset + 1 AS first_missing,
       lead(topic_offset) OVER w - 1 AS last_missing,
       lead(topic_offset) OVER w - 1 - topic_offset AS missing_records,
       make_timestamp(epoch_us(broker_time)) AS time_before,
       make_timestamp(epoch_us(lead(broker_time) OVER w)) AS time_after
FROM message_topic
WINDOW w AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_records > 0
