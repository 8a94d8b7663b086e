SELECT topic, "partition", "offset", event_time, year, month, day, hour, minute FROM message_txns
