, stacked AS (
    SELECT 'card_type' AS dimension, card_type AS dim_value, "timestamp" AS arrival, amount FROM message_txns
    UNION ALL SELECT 'merchant', merchant, "timestamp", amount FROM message_txns
    UNION ALL SELECT 'country', country, "timestamp", amount FROM message_txns
)
SELECT dimension, dim_value, date_trunc('minute', arrival) AS window_start,
       date_trunc('minute', arrival) + INTERVAL 1 MINUTE AS window_end,
       count(dim_value) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum
FROM stacked GROUP BY ALL
