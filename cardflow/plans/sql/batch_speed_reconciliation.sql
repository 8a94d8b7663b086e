, b AS (
    SELECT CAST(event_time AS DATE) AS event_date, count(*) AS batch_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS batch_sum
    FROM staged GROUP BY 1
), s AS (
    SELECT CAST(event_time AS DATE) AS event_date, count(*) AS speed_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS speed_sum
    FROM message_txns GROUP BY 1
)
SELECT coalesce(b.event_date, s.event_date) AS event_date, coalesce(batch_count, 0) AS batch_count,
       coalesce(speed_count, 0) AS speed_count, batch_sum, speed_sum,
       coalesce(batch_count, 0) - coalesce(speed_count, 0) AS count_diff,
       CAST(coalesce(batch_sum, 0) - coalesce(speed_sum, 0) AS DECIMAL(29, 2)) AS sum_diff
FROM b FULL OUTER JOIN s ON b.event_date IS NOT DISTINCT FROM s.event_date
