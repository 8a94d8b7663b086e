, latest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
    FROM message_txns
)
SELECT id, transaction_id, transaction_date, event_time, merchant, card_number, card_type, country, status,
       amount, year, month, day, hour, minute
FROM latest WHERE rn = 1
