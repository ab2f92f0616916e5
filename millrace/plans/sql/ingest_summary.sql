SELECT feed_file,
       count(*) AS input_rows,
       count(DISTINCT CASE WHEN reason = '' THEN event_id END) AS valid_rows,
       count(*) FILTER (WHERE reason <> '') AS dead_rows,
       count(*) - count(DISTINCT CASE WHEN reason = '' THEN event_id END) - count(*) FILTER (WHERE reason <> '') AS duplicate_rows
FROM tagged
GROUP BY feed_file
