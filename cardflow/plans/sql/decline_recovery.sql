, used AS (
    SELECT merchant, status, amount,
           count(*) FILTER (WHERE status = 'APPROVED') OVER (
               PARTITION BY merchant, nullif(regexp_replace(card_number, '[^0-9]', '', 'g'), '') ORDER BY "timestamp"
               RANGE BETWEEN to_microseconds(1) FOLLOWING AND to_hours(24) FOLLOWING) > 0 AS recovered
    FROM message_txns
    WHERE merchant IS NOT NULL AND regexp_matches(card_number, '[0-9]')
)
SELECT merchant, count(*) AS declined_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS declined_sum,
       count(*) FILTER (WHERE recovered) AS recovered_count,
       CAST(sum(amount) FILTER (WHERE recovered) AS DECIMAL(28, 2)) AS recovered_sum,
       count(*) FILTER (WHERE recovered) / count(*) AS recovery_rate
FROM used
WHERE status = 'REJECTED'
GROUP BY merchant
