-- uses: topic_messages
SELECT make_timestamp(floor(sent_seconds / 3600)::BIGINT * 3600000000) AS hour_start,
       count(*) AS messages, count(*) FILTER (flag) AS flagged, avg(flag::INTEGER) AS flag_rate,
       count(*) FILTER (epoch_us(broker_time) > (sent_seconds + 420) * 1000000) AS late_messages
FROM topic_messages
WHERE sent_seconds BETWEEN -2208988800 AND 253402300799
GROUP BY ALL
