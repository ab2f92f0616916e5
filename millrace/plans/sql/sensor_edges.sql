SELECT * FROM rebuilt WHERE relationship = 'MONITORS'
