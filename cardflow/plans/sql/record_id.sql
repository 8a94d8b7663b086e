SELECT topic, "partition", "offset", transaction_id, id FROM message_txns
