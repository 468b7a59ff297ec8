SELECT id, hour(timezone('UTC', time)) AS hour, CAST(timezone('UTC', time) AS DATE) AS date, dayname(timezone('UTC', time)) AS day_name, isodow(timezone('UTC', time)) - 1 AS weekday
FROM ws302_sonido WHERE time IS NOT NULL
