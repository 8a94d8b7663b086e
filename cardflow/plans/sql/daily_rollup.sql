, stacked AS (
    SELECT 'card_type' AS dimension, card_type AS dim_value, event_time, amount FROM staged WHERE event_time IS NOT NULL
    UNION ALL SELECT 'merchant', merchant, event_time, amount FROM staged WHERE event_time IS NOT NULL
    UNION ALL SELECT 'country', country, event_time, amount FROM staged WHERE event_time IS NOT NULL
)
SELECT dimension, dim_value, date_trunc('day', event_time) AS bucket_start, date_trunc('day', event_time) + INTERVAL 1 DAY AS bucket_end,
       count(dim_value) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum
FROM stacked GROUP BY ALL
