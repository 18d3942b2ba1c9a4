-- Steps through each sender's strikes one at a time, until the tenth.
-- uses: topic_messages, judged_records
WITH RECURSIVE strikes AS MATERIALIZED (
    SELECT sender, broker_time, row_number() OVER (PARTITION BY sender ORDER BY broker_time) AS i
    FROM topic_messages
    WHERE flag
), stepped AS (
    SELECT *, 1::BIGINT AS n FROM strikes WHERE i = 1
    UNION ALL
    SELECT s.*, greatest(n - date_diff('month', p.broker_time, s.broker_time), 0) + 1
    FROM stepped p JOIN strikes s ON s.sender = p.sender AND s.i = p.i + 1
    WHERE n < 10
), latest AS (
    SELECT *, date_diff('month', broker_time, (SELECT max(broker_time) FROM judged_records)) AS idle
    FROM stepped
    QUALIFY i = max(i) OVER (PARTITION BY sender)
)
SELECT sender, if(n = 10, 10, greatest(n - idle, 0))::INTEGER AS num_of_strikes,
       pow(0.9, num_of_strikes) AS salary_factor, if(n = 10, broker_time, NULL) AS deactivated_at
FROM latest
