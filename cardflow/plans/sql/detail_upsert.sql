, latest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
    FROM message_txns
), new_details AS (
    SELECT id, transaction_id, transaction_date, event_time, merchant, card_number, card_type, country, status,
           amount, year, month, day, hour, minute
    FROM latest WHERE rn = 1
), stored AS (
    SELECT id, transaction_id, transaction_date, timezone('UTC', event_time) AS event_time, merchant, card_number,
           card_type, country, status, amount, year, month, day, hour, minute
    FROM detail_store
)
SELECT * FROM new_details
UNION ALL
SELECT * FROM stored WHERE id NOT IN (SELECT id FROM new_details)
