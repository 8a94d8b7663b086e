, visits AS (
    SELECT merchant, regexp_replace(card_number, '[^0-9]', '', 'g') AS card, CAST("timestamp" AS DATE) AS day,
           min(CAST("timestamp" AS DATE)) OVER (PARTITION BY merchant, card) AS first_day
    FROM message_txns
    WHERE merchant IS NOT NULL AND regexp_matches(card_number, '[0-9]')
),
reached AS (
    SELECT merchant, card, day + CAST(k AS INTEGER) AS day, bool_or(k = 0) AS seen, bool_or(k = 0 AND day = first_day) AS is_new
    FROM visits CROSS JOIN range(7) AS later(k)
    GROUP BY merchant, card, visits.day + CAST(k AS INTEGER)
)
SELECT merchant, day, count(*) FILTER (WHERE seen) AS cards_day, count(*) AS cards_7_days, count(*) FILTER (WHERE is_new) AS new_cards
FROM reached
WHERE day <= (SELECT max(day) FROM visits)
GROUP BY merchant, day
