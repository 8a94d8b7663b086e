SELECT topic, "partition", "offset", "timestamp", value FROM distinct_messages
