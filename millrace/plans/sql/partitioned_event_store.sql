SELECT CAST(event_ts AS DATE) AS event_date, *, CAST(NULL AS TIMESTAMP) AS created_at FROM events
