SELECT merchant, hour, count(merchant) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum
FROM staged GROUP BY merchant, hour
