, attempts AS (
    SELECT topic, "partition", "offset", "timestamp", nullif(regexp_replace(card_number, '[^0-9]', '', 'g'), '') AS card, amount
    FROM message_txns
),
counted AS (
    SELECT topic, "partition", "offset", "timestamp", card, count(*) OVER recent AS attempts,
           CAST(sum(amount) OVER recent AS DECIMAL(28, 2)) AS attempted_amount
    FROM attempts
    WHERE card IS NOT NULL
    WINDOW recent AS (PARTITION BY card ORDER BY "timestamp"
                      RANGE BETWEEN to_microseconds(599999999) PRECEDING AND CURRENT ROW)
)
SELECT * FROM counted WHERE attempts >= 3
