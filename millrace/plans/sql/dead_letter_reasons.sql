, d AS (SELECT regexp_extract(feed_file, 'dt=([^/]*)', 1) AS landing_day, * FROM tagged),
c AS (SELECT landing_day, count(*) AS rows_in_day,
             count(*) FILTER (WHERE reason LIKE '%Missing event_id; %') AS missing_event_id,
             count(*) FILTER (WHERE reason LIKE '%Invalid or missing source; %') AS invalid_source,
             count(*) FILTER (WHERE reason LIKE '%Missing machine_id; %') AS missing_machine_id,
             count(*) FILTER (WHERE reason LIKE '%Invalid or missing event_ts; %') AS invalid_event_ts,
             count(*) FILTER (WHERE reason LIKE '%Invalid or missing ingestion_ts; %') AS invalid_ingestion_ts,
             count(*) FILTER (WHERE reason LIKE '%Missing metric or value for machine_signal; %') AS missing_signal_metric_or_value
      FROM d GROUP BY landing_day)
SELECT landing_day, rule, failures, rows_in_day FROM c
UNPIVOT (failures FOR rule IN (missing_event_id, invalid_source, missing_machine_id, invalid_event_ts,
                               invalid_ingestion_ts, missing_signal_metric_or_value))
WHERE failures > 0
