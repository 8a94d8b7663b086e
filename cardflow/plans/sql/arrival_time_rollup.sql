SELECT date_trunc('minute', "timestamp") AS window_start, date_trunc('minute', "timestamp") + INTERVAL 1 minute AS window_end,
       merchant, count(merchant) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum
FROM message_txns WHERE "timestamp" IS NOT NULL GROUP BY ALL
