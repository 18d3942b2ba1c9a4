-- The message history with plain UTC times and days.
SELECT sender, receiver, message, flag, make_timestamp(epoch_us(h.sent_at)) AS sent_at,
       make_timestamp(epoch_us(h.sent_at))::DATE AS sent_day
FROM message_history h
