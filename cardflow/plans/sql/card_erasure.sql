, cards AS (
    SELECT DISTINCT regexp_replace(card_number, '[^0-9]', '', 'g') AS card
    FROM detail_store WHERE suffix(regexp_replace(card_number, '[^0-9]', '', 'g'), '7')
), numbers AS (
    SELECT DISTINCT file_path, line_no, payload,
           unnest(CASE WHEN decodable THEN [regexp_replace(card_number, '[^0-9]', '', 'g')]
                       ELSE list_transform(regexp_extract_all(payload, '[0-9 -]+'), lambda x: regexp_replace(x, '[^0-9]', '', 'g')) END) AS card
    FROM typed WHERE origin = 'archive'
), erased AS (
    SELECT DISTINCT file_path, line_no, payload AS line FROM numbers SEMI JOIN cards USING (card)
)
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY line_no, line) AS INTEGER) AS line_no, line
FROM tx_archive_lines ANTI JOIN erased USING (file_path, line_no, line)
