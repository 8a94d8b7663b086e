, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn,
           row_number() OVER (PARTITION BY id, "timestamp" < TIMESTAMP '2026-03-15 00:00:00'
                              ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn_early
    FROM message_txns
), early AS (
    SELECT id, transaction_id, transaction_date, event_time, merchant, card_number, card_type, country, status,
           amount, year, month, day, hour, minute
    FROM ranked WHERE "timestamp" < TIMESTAMP '2026-03-15 00:00:00' AND rn_early = 1
), final AS (
    SELECT id, transaction_id, transaction_date, event_time, merchant, card_number, card_type, country, status,
           amount, year, month, day, hour, minute
    FROM ranked WHERE rn = 1
), store AS (
    SELECT * FROM early
    UNION ALL
    SELECT id, transaction_id, transaction_date, timezone('UTC', event_time), merchant, card_number,
           card_type, country, status, amount, year, month, day, hour, minute
    FROM detail_store WHERE id NOT IN (SELECT id FROM early)
)
SELECT f.*, CASE WHEN f.id IN (SELECT id FROM store) THEN 'update' ELSE 'insert' END AS change
FROM (SELECT * FROM final EXCEPT SELECT * FROM store) f
