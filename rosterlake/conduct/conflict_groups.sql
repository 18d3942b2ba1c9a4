-- uses: utc_messages
WITH RECURSIVE linked AS (
    SELECT a, b
    FROM (SELECT sender AS a, receiver AS b, sent_day FROM utc_messages WHERE flag
          UNION
          SELECT receiver, sender, sent_day FROM utc_messages WHERE flag)
    WHERE a <> b
    GROUP BY a, b
    HAVING count(*) >= 2
), reached AS (
    SELECT DISTINCT a AS emp_id, a AS other FROM linked
    UNION
    SELECT emp_id, b FROM reached JOIN linked ON other = a
)
SELECT emp_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE a = emp_id) AS links
FROM reached
GROUP BY emp_id
