-- The row stored last of each reading, and all rows without a time or a source.
SELECT 'em310_soterrados' AS tabla, arg_max(id, (coalesce(epoch_us(created_at), -1), id)) AS id, count(*) AS copies FROM em310_soterrados WHERE time IS NOT NULL AND device_name <> '' GROUP BY time, device_name
UNION ALL SELECT 'em310_soterrados', id, 1 FROM em310_soterrados WHERE (time IS NOT NULL AND device_name <> '') IS NOT TRUE
UNION ALL SELECT 'em500_co2' AS tabla, arg_max(id, (coalesce(epoch_us(created_at), -1), id)) AS id, count(*) AS copies FROM em500_co2 WHERE time IS NOT NULL AND device_name <> '' GROUP BY time, device_name
UNION ALL SELECT 'em500_co2', id, 1 FROM em500_co2 WHERE (time IS NOT NULL AND device_name <> '') IS NOT TRUE
UNION ALL SELECT 'ws302_sonido' AS tabla, arg_max(id, (coalesce(epoch_us(created_at), -1), id)) AS id, count(*) AS copies FROM ws302_sonido WHERE time IS NOT NULL AND Address <> '' GROUP BY time, tenant_name, Address, Location
UNION ALL SELECT 'ws302_sonido', id, 1 FROM ws302_sonido WHERE (time IS NOT NULL AND Address <> '') IS NOT TRUE
