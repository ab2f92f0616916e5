SELECT * FROM metric_hours
