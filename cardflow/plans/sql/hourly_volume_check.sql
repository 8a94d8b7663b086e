, hourly AS (
    SELECT date_trunc('hour', "timestamp") AS h, card_type, merchant, country FROM message_txns
), counts AS (
    SELECT 'card_type' AS dimension, card_type AS dim_value, h, count(*) AS n FROM hourly WHERE card_type IS NOT NULL GROUP BY 2, 3
    UNION ALL SELECT 'merchant', merchant, h, count(*) FROM hourly WHERE merchant IS NOT NULL GROUP BY 2, 3
    UNION ALL SELECT 'country', country, h, count(*) FROM hourly WHERE country IS NOT NULL GROUP BY 2, 3
), hours AS (
    SELECT unnest(generate_series((SELECT min(h) FROM hourly) + INTERVAL 7 DAY, (SELECT max(h) FROM hourly), INTERVAL 1 HOUR)) AS hour_start
), grid AS (
    SELECT dimension, dim_value, hour_start FROM (SELECT DISTINCT dimension, dim_value FROM counts) CROSS JOIN hours
), levels AS (
    SELECT g.dimension, g.dim_value, g.hour_start,
           CAST(coalesce(sum(c.n) FILTER (WHERE c.h = g.hour_start), 0) AS BIGINT) AS total_count,
           coalesce(sum(c.n) FILTER (WHERE c.h < g.hour_start), 0) / 7 AS usual_count
    FROM grid g
    JOIN counts c ON c.dimension = g.dimension AND c.dim_value = g.dim_value AND c.h BETWEEN g.hour_start - INTERVAL 7 DAY AND g.hour_start
                 AND hour(c.h) = hour(g.hour_start)
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN usual_count > 0 THEN total_count / usual_count END AS ratio FROM levels
