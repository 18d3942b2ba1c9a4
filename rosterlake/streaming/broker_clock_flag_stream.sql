-- uses: judged_records, listed_words
SELECT topic_partition, topic_offset, sender, receiver, message,
       floor(epoch(broker_time))::BIGINT AS sent_seconds,
       EXISTS (FROM listed_words WHERE contains(lowered, word)) AS flag
FROM (SELECT *, lower(message) AS lowered FROM judged_records)
WHERE sender || receiver || message IS NOT NULL
