-- uses: listed_words, utc_messages
WITH hits AS (
    SELECT sender,
           list_has_any(regexp_extract_all(lowered, '[\p{L}\p{Nd}]+'),
                        (SELECT list(word) FROM listed_words)) AS whole
    FROM (SELECT *, lower(message) AS lowered FROM utc_messages)
    WHERE EXISTS (FROM listed_words WHERE contains(lowered, word))
)
SELECT sender, count(*) AS substring_hits, count(*) FILTER (whole) AS whole_word_hits,
       count(*) FILTER (NOT whole) AS doubtful_hits
FROM hits
GROUP BY sender
