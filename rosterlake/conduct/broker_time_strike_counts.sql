-- uses: topic_messages
SELECT sender, count(*) FILTER (broker_time >= '2024-08-31') AS broker_count,
       count(*) FILTER (sent_seconds >= epoch(DATE '2024-08-31')) AS payload_count,
       least(broker_count, 10)::INTEGER AS num_of_strikes
FROM topic_messages
WHERE flag
GROUP BY sender
