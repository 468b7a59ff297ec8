SELECT * FROM ws302_sonido
