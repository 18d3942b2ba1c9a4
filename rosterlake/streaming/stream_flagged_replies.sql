-- uses: topic_messages
SELECT a.topic_partition, a.topic_offset, b.topic_partition AS reply_partition,
       b.topic_offset AS reply_offset, a.sender, a.receiver, b.broker_time AS replied_at
FROM topic_messages a JOIN topic_messages b ON b.sender = a.receiver AND b.receiver = a.sender
WHERE a.flag AND b.flag AND a.sender <> a.receiver
  AND b.broker_time > a.broker_time AND b.broker_time <= a.broker_time + INTERVAL 10 MINUTE
