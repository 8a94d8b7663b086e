, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn,
           count(*) OVER (PARTITION BY transaction_id) AS copies,
           count(DISTINCT value) OVER (PARTITION BY transaction_id) = 1 AS same_payload
    FROM message_txns WHERE transaction_id IS NOT NULL AND transaction_id <> ''
)
SELECT transaction_id, copies, topic, "partition", "offset", "timestamp", same_payload FROM ranked WHERE rn = 1
