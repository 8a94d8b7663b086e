SELECT country, hour, count(country) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum
FROM staged GROUP BY country, hour
