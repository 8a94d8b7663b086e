, rows AS (
    SELECT d.topic, CAST(d."timestamp" AS DATE) AS arrival_date, d.decodable, t.event_time, t.status, t.amount,
           t.card_type, t.merchant, t.country, t.transaction_id
    FROM (SELECT * FROM decoded WHERE origin = 'message') d
    LEFT JOIN message_txns t USING (topic, "partition", "offset")
)
SELECT topic, arrival_date, count(*) AS messages,
       count(*) FILTER (WHERE NOT decodable) AS undecodable,
       count(*) FILTER (WHERE decodable AND event_time IS NULL) AS no_event_time,
       count(*) FILTER (WHERE decodable AND status IS NULL) AS bad_status,
       count(*) FILTER (WHERE decodable AND amount IS NULL) AS no_amount,
       count(*) FILTER (WHERE decodable AND card_type IS NULL) AS no_card_type,
       count(*) FILTER (WHERE decodable AND merchant IS NULL) AS no_merchant,
       count(*) FILTER (WHERE decodable AND country IS NULL) AS no_country,
       count(*) FILTER (WHERE decodable AND (transaction_id IS NULL OR transaction_id = '')) AS no_transaction_id
FROM rows GROUP BY topic, arrival_date
