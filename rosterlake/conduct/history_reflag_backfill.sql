-- uses: listed_words, utc_messages
WITH judged AS (
    SELECT *, EXISTS (FROM listed_words WHERE contains(lowered, word)) AS new_flag
    FROM (SELECT *, lower(message) AS lowered FROM utc_messages)
)
SELECT sender, receiver, sent_at, message, new_flag FROM judged WHERE new_flag <> flag
