, grains AS (
    SELECT * FROM (VALUES ('m', 'minute'), ('H', 'hour'), ('D', 'day'), ('M', 'month'), ('Y', 'year')) g(grain, unit)
)
SELECT topic, "partition", "offset", grain, event_time,
       date_trunc(unit, event_time) AS bucket_start,
       date_trunc(unit, event_time) + CASE unit WHEN 'minute' THEN INTERVAL 1 MINUTE WHEN 'hour' THEN INTERVAL 1 HOUR
           WHEN 'day' THEN INTERVAL 1 DAY WHEN 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 1 YEAR END AS bucket_end
FROM message_txns CROSS JOIN grains
WHERE event_time IS NOT NULL
