, log AS (
    SELECT topic, value, count(*) AS log_copies FROM distinct_messages
    WHERE value IS NOT NULL AND value <> '' AND "timestamp" < TIMESTAMP '2026-03-28 00:00:00'
    GROUP BY 1, 2
), archived AS (
    SELECT split_part(file_path, '/', 1) AS topic, line AS value, count(*) AS archive_copies
    FROM tx_archive_lines WHERE NOT suffix(file_path, '.tmp') GROUP BY 1, 2
)
SELECT l.topic, l.value, l.log_copies, coalesce(a.archive_copies, 0) AS archive_copies,
       l.log_copies - coalesce(a.archive_copies, 0) AS missing
FROM log l LEFT JOIN archived a USING (topic, value)
WHERE coalesce(a.archive_copies, 0) < l.log_copies
