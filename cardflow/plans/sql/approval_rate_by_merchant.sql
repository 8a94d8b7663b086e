SELECT merchant,
       count(*) FILTER (WHERE status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE status = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE status IS NULL) AS unknown,
       CAST(sum(amount) FILTER (WHERE status = 'APPROVED') AS DECIMAL(28, 2)) AS approved_amount,
       CASE WHEN count(*) FILTER (WHERE status IS NOT NULL) > 0
            THEN CAST(count(*) FILTER (WHERE status = 'APPROVED') AS DOUBLE) / count(*) FILTER (WHERE status IS NOT NULL) END AS approval_rate
FROM message_txns GROUP BY merchant
