, slid AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - INTERVAL (k * 15) MINUTE AS window_start, card_type, amount
    FROM message_txns CROSS JOIN range(4) r(k)
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, card_type,
       count(card_type) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum
FROM slid GROUP BY ALL
