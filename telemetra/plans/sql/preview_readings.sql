SELECT id, time, device_name, distance, status FROM em310_soterrados ORDER BY id LIMIT 5
