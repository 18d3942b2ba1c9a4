-- uses: listed_words, utc_messages
WITH used AS (
    SELECT sent_at, unnest(regexp_extract_all(lower(message), '[\p{L}\p{Nd}]+')) AS token
    FROM utc_messages
), counted AS (
    SELECT token, count(*) AS occurrences, min(sent_at) AS first_used, max(sent_at) AS last_used
    FROM used
    GROUP BY token
)
SELECT *, EXISTS (FROM listed_words WHERE contains(token, word)) AS is_reserved FROM counted
