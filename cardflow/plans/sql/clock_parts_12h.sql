SELECT topic, "partition", "offset", event_time, year, month, day,
       CAST(hour % 12 AS INTEGER) AS hour, minute, CAST(second(event_time) AS INTEGER) AS second
FROM message_txns
