-- Shared definitions (DuckDB): distinct messages, decoded payloads of messages and
-- archive lines, typed transactions of messages and staged archive lines.
distinct_messages AS (
    SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
    FROM tx_messages
),
payload_source AS (
    SELECT 'message' AS origin, topic, "partition", "offset", "timestamp",
           CAST(NULL AS VARCHAR) AS file_path, CAST(NULL AS INTEGER) AS line_no, value AS payload
    FROM distinct_messages
    UNION ALL
    SELECT 'archive', NULL, NULL, NULL, NULL, file_path, line_no, line
    FROM tx_archive_lines
),
validated AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS decodable
    FROM payload_source
),
decoded AS (
    SELECT v.*,
           CASE WHEN decodable THEN json_extract_string(payload, '$.transactionId') END AS transaction_id,
           CASE WHEN decodable THEN json_extract_string(payload, '$.merchant') END AS merchant,
           CASE WHEN decodable THEN json_extract_string(payload, '$.cardNumber') END AS card_number,
           CASE WHEN decodable THEN json_extract_string(payload, '$.cardType') END AS card_type,
           CASE WHEN decodable THEN json_extract_string(payload, '$.status') END AS status_code,
           CASE WHEN decodable THEN json_extract_string(payload, '$.country') END AS country,
           CASE WHEN decodable THEN json_extract_string(payload, '$.transactionDate') END AS transaction_date,
           CASE WHEN decodable THEN
               CASE WHEN json_type(payload, '$.amount') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
                        THEN TRY_CAST(CAST(json_extract(payload, '$.amount') AS VARCHAR) AS DECIMAL(18, 2))
                    WHEN json_type(payload, '$.amount') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(payload, '$.amount'), '-?[0-9]+(\.[0-9]+)?')
                        THEN TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(18, 2))
               END
           END AS amount
    FROM validated v
),
date_parts AS (
    SELECT d.*,
           regexp_extract(regexp_replace(transaction_date, '^\s+|\s+$', '', 'g'),
                          '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,6}))?$',
                          ['y', 'mo', 'd', 'h', 'mi', 's', 'dot', 'f']) AS p
    FROM decoded d
),
timed AS (
    SELECT * EXCLUDE (p),
           CASE WHEN p.y <> '' AND TRY_CAST(p.y AS INTEGER) >= 1 AND TRY_CAST(p.h AS INTEGER) <= 23
                     AND TRY_CAST(p.mi AS INTEGER) <= 59 AND TRY_CAST(p.s AS INTEGER) <= 59
                THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST(p.y AS INTEGER), TRY_CAST(p.mo AS INTEGER),
                                         TRY_CAST(p.d AS INTEGER), TRY_CAST(p.h AS INTEGER), TRY_CAST(p.mi AS INTEGER), TRY_CAST(p.s AS INTEGER)),
                                  '%Y-%m-%d %H:%M:%S')
                     + to_microseconds(CASE WHEN p.f = '' THEN 0 ELSE CAST(rpad(p.f, 6, '0') AS BIGINT) END)
           END AS event_time
    FROM date_parts
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(status_code, '[+-]?[0-9]+') THEN TRY_CAST(status_code AS INTEGER) END AS status_number,
           CAST(year(event_time) AS INTEGER) AS year,
           CAST(month(event_time) AS INTEGER) AS month,
           CAST(day(event_time) AS INTEGER) AS day,
           CAST(hour(event_time) AS INTEGER) AS hour,
           CAST(minute(event_time) AS INTEGER) AS minute
    FROM timed
),
message_txns AS (
    SELECT topic, "partition", "offset", "timestamp", payload AS value,
           transaction_id, merchant, card_number, card_type, status_code, country, transaction_date, amount,
           event_time, year, month, day, hour, minute,
           CASE WHEN status_number < 5 THEN 'REJECTED' WHEN status_number >= 5 THEN 'APPROVED' END AS status,
           CASE WHEN transaction_id IS NOT NULL AND transaction_id <> '' THEN transaction_id
                ELSE topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) END AS id
    FROM typed
    WHERE origin = 'message' AND decodable
),
archive_rows AS (
    SELECT file_path, line_no, payload AS line, decodable,
           split_part(file_path, '/', 1) AS topic, split_part(file_path, '/', 2) AS archive_day,
           transaction_id, transaction_date, event_time, merchant, card_number, card_type, country,
           status_code, amount, year, month, day, hour, minute
    FROM typed
    WHERE origin = 'archive' AND NOT regexp_full_match(payload, '\s*')
),
staged AS (
    SELECT * EXCLUDE (line, decodable)
    FROM archive_rows
    WHERE decodable AND NOT suffix(file_path, '.tmp')
)
