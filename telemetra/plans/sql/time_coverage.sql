SELECT count(*) AS readings, min(time) AS first_time, max(time) AS last_time FROM ws302_sonido
