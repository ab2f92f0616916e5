SELECT event_id, machine_id, reason FROM tagged WHERE reason <> ''
