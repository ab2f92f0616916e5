SELECT feed_file, line_no, event_ts, ingestion_ts FROM typed
