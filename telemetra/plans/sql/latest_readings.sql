SELECT * FROM ws302_sonido ORDER BY time DESC NULLS LAST, id DESC LIMIT 10000
