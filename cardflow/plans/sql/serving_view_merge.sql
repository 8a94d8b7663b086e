, pooled AS (
    SELECT event_time, card_type, merchant, country, amount FROM staged WHERE event_time < TIMESTAMP '2026-03-27 00:00:00'
    UNION ALL
    SELECT event_time, card_type, merchant, country, amount FROM message_txns WHERE event_time >= TIMESTAMP '2026-03-27 00:00:00'
), stacked AS (
    SELECT 'card_type' AS dimension, card_type AS dim_value, event_time, amount FROM pooled WHERE event_time IS NOT NULL
    UNION ALL SELECT 'merchant', merchant, event_time, amount FROM pooled WHERE event_time IS NOT NULL
    UNION ALL SELECT 'country', country, event_time, amount FROM pooled WHERE event_time IS NOT NULL
)
SELECT dimension, dim_value, date_trunc('hour', event_time) AS hour_start,
       count(dim_value) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum
FROM stacked GROUP BY ALL
