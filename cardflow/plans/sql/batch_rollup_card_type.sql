SELECT card_type, hour, count(card_type) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum
FROM staged GROUP BY card_type, hour
