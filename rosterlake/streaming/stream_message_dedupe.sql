-- uses: judged_records
SELECT DISTINCT sender, receiver, sent_seconds, message FROM judged_records WHERE reason IS NULL
