SELECT feed_file, line_no, event_id, reason FROM tagged
