-- uses: listed_words, utc_messages
SELECT word, count(sender) AS messages, count(DISTINCT sender) AS senders, max(sent_at) AS last_used
FROM listed_words
LEFT JOIN (SELECT *, lower(message) AS lowered FROM utc_messages) ON contains(lowered, word)
GROUP BY word
