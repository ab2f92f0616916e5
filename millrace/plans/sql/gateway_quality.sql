, g AS (SELECT regexp_extract(feed_file, 'gw-([^/]*?)\.jsonl$', 1) AS gateway,
               regexp_extract(feed_file, 'dt=([^/]*)', 1) AS landing_day, * FROM tagged)
SELECT gateway, landing_day, count(*) AS rows, count(*) FILTER (WHERE reason <> '') AS dead_rows,
       count(*) FILTER (WHERE reason = '') - count(DISTINCT CASE WHEN reason = '' THEN event_id END) AS repeated_valid_rows,
       avg(date_diff('microsecond', event_ts, ingestion_ts) / 1e6) FILTER (WHERE reason = '') AS avg_lag_s,
       max(date_diff('microsecond', event_ts, ingestion_ts) / 1e6) FILTER (WHERE reason = '') AS max_lag_s
FROM g GROUP BY gateway, landing_day
