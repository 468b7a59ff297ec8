-- Pauses of more than three hours; a sensor silent at the newest time of all has no end.
WITH e AS (SELECT 'em310_soterrados' AS tabla, upper(device_name) AS device_name, time FROM em310_soterrados
           UNION SELECT 'em500_co2', upper(device_name), time FROM em500_co2),
known AS (SELECT * FROM e WHERE time IS NOT NULL AND device_name <> ''),
p AS (SELECT *, lead(time) OVER (PARTITION BY tabla, device_name ORDER BY time) AS following, (SELECT max(time) FROM known) AS newest FROM known)
SELECT tabla, device_name, time AS silent_from, following AS silent_until,
       (epoch_us(coalesce(following, newest)) - epoch_us(time)) / 3.6e9 AS hours
FROM p WHERE coalesce(following, newest) - time > INTERVAL 3 HOUR
