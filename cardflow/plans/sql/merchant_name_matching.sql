, known AS (
    SELECT DISTINCT label, upper(replace(trim(regexp_replace(label, '[ \t\n\r]+', ' ', 'g')), 'ß', 'SS')) AS name FROM merchant_weights
), texts AS (
    SELECT merchant, count(*) AS total_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sum,
           upper(replace(trim(regexp_replace(merchant, '[ \t\n\r]+', ' ', 'g')), 'ß', 'SS')) AS name
    FROM message_txns WHERE merchant IS NOT NULL GROUP BY merchant
)
SELECT merchant, coalesce((SELECT label FROM known k WHERE k.label = t.merchant), (SELECT min(label) FROM known k WHERE k.name = t.name)) AS label,
       total_count, total_sum
FROM texts t
