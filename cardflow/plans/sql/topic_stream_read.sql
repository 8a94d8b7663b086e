SELECT topic, "partition", "offset", "timestamp", value FROM distinct_messages
WHERE topic IN ('card-auth', 'card-auth-retry')
