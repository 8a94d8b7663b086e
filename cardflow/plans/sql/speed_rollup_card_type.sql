SELECT date_trunc('minute', event_time) AS window_start, date_trunc('minute', event_time) + INTERVAL 1 minute AS window_end,
       card_type, count(card_type) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum
FROM message_txns WHERE event_time IS NOT NULL GROUP BY ALL
