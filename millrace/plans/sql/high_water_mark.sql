SELECT max(ingestion_ts) AS mark, max(ingestion_ts) - INTERVAL 2 HOUR AS reprocess_from FROM signals
