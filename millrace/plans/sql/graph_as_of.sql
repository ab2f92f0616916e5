SELECT * FROM graph WHERE valid_from <= TIMESTAMP '2026-03-09 00:00:00'
