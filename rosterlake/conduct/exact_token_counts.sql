-- The exact numbers of which approx_frequent_words estimates the largest.
WITH used AS (
    SELECT flag, unnest(regexp_extract_all(lower(message), '[\p{L}\p{Nd}]+')) AS token
    FROM message_history
)
SELECT flag, token, count(*) AS occurrences FROM used GROUP BY ALL
