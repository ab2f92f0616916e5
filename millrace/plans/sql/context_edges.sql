SELECT * FROM rebuilt
