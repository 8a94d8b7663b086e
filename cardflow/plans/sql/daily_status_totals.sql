SELECT CAST(event_time AS DATE) AS event_date, status, count(*) AS tx_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM message_txns GROUP BY 1, 2
