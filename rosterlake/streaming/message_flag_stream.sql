-- uses: topic_messages
SELECT * EXCLUDE (broker_time) FROM topic_messages
