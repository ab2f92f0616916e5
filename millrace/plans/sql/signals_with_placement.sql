SELECT event_id, machine_id, event_ts, metric, value, line_id, factory_id FROM placed
