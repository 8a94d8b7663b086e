, latest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
    FROM message_txns
), details AS (
    SELECT id, transaction_id, transaction_date, event_time, merchant, card_number, card_type, country, status,
           amount, year, month, day, hour, minute
    FROM latest WHERE rn = 1
    UNION ALL
    SELECT id, transaction_id, transaction_date, timezone('UTC', event_time), merchant, card_number,
           card_type, country, status, amount, year, month, day, hour, minute
    FROM detail_store WHERE id NOT IN (SELECT id FROM latest)
)
SELECT id, transaction_id, transaction_date, event_time, merchant,
       sha256('example-secret:' || nullif(regexp_replace(card_number, '[^0-9]', '', 'g'), '')) AS card_token,
       card_type, country, status, amount, year, month, day, hour, minute
FROM details
