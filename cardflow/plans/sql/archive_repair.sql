, sent AS (
    SELECT topic, value AS line, count(*) AS sent, count(*) FILTER (WHERE "timestamp" < TIMESTAMP '2026-03-28 00:00:00') AS due
    FROM distinct_messages WHERE value <> '' GROUP BY 1, 2
), old_lines AS (
    SELECT split_part(file_path, '/', 1) AS topic, split_part(file_path, '/', 2) AS archive_day, line,
           row_number() OVER (PARTITION BY split_part(file_path, '/', 1), line ORDER BY file_path, line_no) AS place,
           count(*) OVER (PARTITION BY split_part(file_path, '/', 1), line) AS held
    FROM tx_archive_lines WHERE NOT suffix(file_path, '.tmp')
), due_messages AS (
    SELECT topic, value AS line, strftime("timestamp", '%y-%m-%d') AS archive_day,
           row_number() OVER (PARTITION BY topic, value ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS place
    FROM distinct_messages WHERE value <> '' AND "timestamp" < TIMESTAMP '2026-03-28 00:00:00'
)
SELECT o.topic, o.archive_day, o.line, false AS added
FROM old_lines o LEFT JOIN sent s USING (topic, line) WHERE s.sent IS NULL OR o.place <= s.sent
UNION ALL
SELECT m.topic, m.archive_day, m.line, true
FROM due_messages m JOIN sent s USING (topic, line)
LEFT JOIN (SELECT topic, line, count(*) AS held FROM old_lines GROUP BY 1, 2) o USING (topic, line)
WHERE m.place <= s.due - coalesce(o.held, 0)
