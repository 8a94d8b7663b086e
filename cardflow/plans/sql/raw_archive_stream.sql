SELECT topic, strftime("timestamp", '%y-%m-%d') AS ingest_day, coalesce(value, '') AS line FROM distinct_messages
