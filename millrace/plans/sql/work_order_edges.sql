SELECT * FROM rebuilt WHERE relationship = 'AFFECTS'
