-- uses: judged_records
SELECT topic_partition, topic_offset, reason, payload FROM judged_records WHERE reason IS NOT NULL
