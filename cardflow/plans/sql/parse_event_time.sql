SELECT topic, "partition", "offset", transaction_date, event_time FROM message_txns
