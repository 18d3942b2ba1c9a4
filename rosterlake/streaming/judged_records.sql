-- Every topic record with its decoded members, and the reason if it holds no message.
WITH objects AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS body
    FROM message_topic
)
SELECT topic_partition, topic_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, payload,
       body ->> 'sender' AS sender, body ->> 'receiver' AS receiver, body ->> 'message' AS message,
       if(json_type(body, 'timestamp') IN ('BIGINT', 'UBIGINT'),
          try_cast(body ->> 'timestamp' AS BIGINT), NULL) AS sent_seconds,
       CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN body IS NULL THEN 'not_object'
            WHEN sender || receiver || message || (body ->> 'timestamp') IS NULL
                THEN 'missing_field'
            WHEN sent_seconds IS NULL THEN 'bad_timestamp' END AS reason
FROM objects
