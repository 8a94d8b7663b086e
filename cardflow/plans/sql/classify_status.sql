SELECT topic, "partition", "offset", status_code, status FROM message_txns
