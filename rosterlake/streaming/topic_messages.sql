-- The topic's valid messages, flagged by the reserved words.
-- uses: judged_records, listed_words
SELECT topic_partition, topic_offset, broker_time, sender, receiver, message, sent_seconds,
       EXISTS (FROM listed_words WHERE contains(lowered, word)) AS flag
FROM (SELECT *, lower(message) AS lowered FROM judged_records WHERE reason IS NULL)
