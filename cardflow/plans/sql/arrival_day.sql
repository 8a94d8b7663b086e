SELECT topic, "partition", "offset", "timestamp", CAST("timestamp" AS DATE) AS ingest_date,
       topic || '/' || strftime("timestamp", '%y-%m-%d') AS archive_folder
FROM distinct_messages
