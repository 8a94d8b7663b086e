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
), changes AS (
    SELECT s.id, concat_ws(',',
        CASE WHEN s.transaction_id IS DISTINCT FROM n.transaction_id THEN 'transaction_id' END,
        CASE WHEN s.transaction_date IS DISTINCT FROM n.transaction_date THEN 'transaction_date' END,
        CASE WHEN s.event_time IS DISTINCT FROM n.event_time THEN 'event_time' END,
        CASE WHEN s.merchant IS DISTINCT FROM n.merchant THEN 'merchant' END,
        CASE WHEN s.card_number IS DISTINCT FROM n.card_number THEN 'card_number' END,
        CASE WHEN s.card_type IS DISTINCT FROM n.card_type THEN 'card_type' END,
        CASE WHEN s.country IS DISTINCT FROM n.country THEN 'country' END,
        CASE WHEN s.status IS DISTINCT FROM n.status THEN 'status' END,
        CASE WHEN s.amount IS DISTINCT FROM n.amount THEN 'amount' END,
        CASE WHEN s.year IS DISTINCT FROM n.year THEN 'year' END,
        CASE WHEN s.month IS DISTINCT FROM n.month THEN 'month' END,
        CASE WHEN s.day IS DISTINCT FROM n.day THEN 'day' END,
        CASE WHEN s.hour IS DISTINCT FROM n.hour THEN 'hour' END,
        CASE WHEN s.minute IS DISTINCT FROM n.minute THEN 'minute' END) AS changed
    FROM stored s JOIN new_details n USING (id)
)
SELECT id, changed FROM changes WHERE changed <> ''
