, marks AS (
    SELECT topic, "partition", "offset", "timestamp", event_time,
           max(event_time) OVER (ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
               - INTERVAL 10 MINUTE AS watermark
    FROM message_txns WHERE event_time IS NOT NULL
)
SELECT topic, "partition", "offset", "timestamp", event_time, watermark,
       CAST(epoch_us(watermark) - epoch_us(event_time) AS DOUBLE) / 1000000 AS lateness_seconds
FROM marks WHERE event_time < watermark
