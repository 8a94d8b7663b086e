SELECT id, timezone('UTC', event_time) AS event_time,
       strftime(timezone('UTC', event_time), '%Y-%m-%d %-I:%-M:%-S') AS wire_date_12h,
       strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') AS wire_date_24h
FROM detail_store
