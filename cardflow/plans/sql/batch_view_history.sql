, stacked AS (
    SELECT 'card_type' AS dimension, card_type AS dim_value, hour, amount, archive_day FROM staged
    UNION ALL SELECT 'merchant', merchant, hour, amount, archive_day FROM staged
    UNION ALL SELECT 'country', country, hour, amount, archive_day FROM staged
)
SELECT dimension, dim_value, hour, count(dim_value) AS total_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum,
       CAST(epoch_ms(TIMESTAMP '2026-03-15 06:00:00') AS BIGINT) AS run_id, TIMESTAMP '2026-03-15 06:00:00' AS run_time,
       CAST(year(TIMESTAMP '2026-03-15 06:00:00') AS INTEGER) AS run_year, CAST(month(TIMESTAMP '2026-03-15 06:00:00') AS INTEGER) AS run_month,
       CAST(day(TIMESTAMP '2026-03-15 06:00:00') AS INTEGER) AS run_day, CAST(hour(TIMESTAMP '2026-03-15 06:00:00') AS INTEGER) AS run_hour,
       CAST(minute(TIMESTAMP '2026-03-15 06:00:00') AS INTEGER) AS run_minute
FROM stacked WHERE archive_day < '26-03-15' GROUP BY dimension, dim_value, hour
UNION ALL
SELECT dimension, dim_value, hour, count(dim_value) AS total_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum,
       CAST(epoch_ms(TIMESTAMP '2026-03-29 06:00:00') AS BIGINT) AS run_id, TIMESTAMP '2026-03-29 06:00:00' AS run_time,
       CAST(year(TIMESTAMP '2026-03-29 06:00:00') AS INTEGER) AS run_year, CAST(month(TIMESTAMP '2026-03-29 06:00:00') AS INTEGER) AS run_month,
       CAST(day(TIMESTAMP '2026-03-29 06:00:00') AS INTEGER) AS run_day, CAST(hour(TIMESTAMP '2026-03-29 06:00:00') AS INTEGER) AS run_hour,
       CAST(minute(TIMESTAMP '2026-03-29 06:00:00') AS INTEGER) AS run_minute
FROM stacked WHERE true GROUP BY dimension, dim_value, hour
