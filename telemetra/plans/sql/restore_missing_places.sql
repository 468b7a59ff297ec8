-- A missing cell takes the sensor's latest value up to its time, else its first; equal times: the highest id.
WITH c AS (SELECT 'em310_soterrados' AS tabla, id, 'Address' AS field, device_name AS sensor, time, nullif(Address, '') AS value FROM em310_soterrados
  UNION ALL SELECT 'em310_soterrados' AS tabla, id, 'Location' AS field, device_name AS sensor, time, nullif(Location, '') AS value FROM em310_soterrados
  UNION ALL SELECT 'em500_co2' AS tabla, id, 'Address' AS field, device_name AS sensor, time, nullif(Address, '') AS value FROM em500_co2
  UNION ALL SELECT 'em500_co2' AS tabla, id, 'Location' AS field, device_name AS sensor, time, nullif(Location, '') AS value FROM em500_co2
  UNION ALL SELECT 'ws302_sonido' AS tabla, id, 'Address' AS field, Location AS sensor, time, nullif(Address, '') AS value FROM ws302_sonido),
k AS (SELECT * FROM c WHERE time IS NOT NULL AND sensor <> '')
SELECT m.tabla, m.id, m.field,
       coalesce(arg_max(o.value, (o.time, o.id)) FILTER (WHERE o.time <= m.time), arg_min(o.value, (o.time, -o.id))) AS value
FROM k m JOIN k o ON m.tabla = o.tabla AND m.field = o.field AND m.sensor = o.sensor AND m.value IS NULL AND o.value IS NOT NULL
GROUP BY m.tabla, m.id, m.field
