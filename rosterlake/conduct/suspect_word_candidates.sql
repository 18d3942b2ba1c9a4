-- uses: listed_words
WITH held AS (
    SELECT flag,
           unnest(list_distinct(regexp_extract_all(lower(message), '[\p{L}\p{Nd}]+'))) AS token
    FROM message_history
), counted AS (
    SELECT token, count(*) AS messages, count(*) FILTER (flag) AS flagged,
           flagged * (SELECT count(*) FROM message_history)
               / (messages * (SELECT count(*) FROM message_history WHERE flag)) AS lift
    FROM held
    GROUP BY token
)
SELECT * FROM counted
WHERE flagged >= 5 AND lift >= 3 AND NOT EXISTS (FROM listed_words WHERE contains(token, word))
