SELECT 'card_type' AS dimension, card_type AS dim_value, hour, count(card_type) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum
FROM message_txns GROUP BY 2, 3
UNION ALL
SELECT 'merchant', merchant, hour, count(merchant), CAST(sum(amount) AS DECIMAL(28, 2)) FROM message_txns GROUP BY 2, 3
UNION ALL
SELECT 'country', country, hour, count(country), CAST(sum(amount) AS DECIMAL(28, 2)) FROM message_txns GROUP BY 2, 3
