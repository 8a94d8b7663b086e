, ordered AS (
    SELECT *, row(transaction_date, event_time, merchant, card_number, card_type, country, status, amount) AS v,
           row_number() OVER w AS place, lag(row(transaction_date, event_time, merchant, card_number, card_type, country, status, amount)) OVER w AS before
    FROM message_txns
    WINDOW w AS (PARTITION BY id ORDER BY "timestamp", topic, "partition", "offset")
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, "timestamp" AS valid_from, lead("timestamp") OVER w AS valid_to,
       transaction_date, event_time, merchant, card_number, card_type, country, status, amount
FROM ordered
WHERE place = 1 OR v IS DISTINCT FROM before
WINDOW w AS (PARTITION BY id ORDER BY "timestamp", topic, "partition", "offset")
