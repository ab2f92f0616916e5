SELECT *, CAST(NULL AS TIMESTAMP) AS created_at FROM graph
