-- The reserved words that can match.
SELECT DISTINCT lower(word) AS word FROM reserved_words WHERE word <> ''
