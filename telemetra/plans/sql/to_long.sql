-- One row per cell of em310_soterrados, every column included; times as UTC text with
-- six fraction digits only when the time has a fraction.
WITH t AS (
  SELECT *,
    strftime(timezone('UTC', time), '%Y-%m-%d %H:%M:%S')
      || CASE WHEN date_trunc('second', time) = time THEN '' ELSE strftime(timezone('UTC', time), '.%f') END AS time_text,
    strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S')
      || CASE WHEN date_trunc('second', created_at) = created_at THEN '' ELSE strftime(timezone('UTC', created_at), '.%f') END AS created_text
  FROM em310_soterrados
)
SELECT id, time, device_name, 'id' AS variable, CAST(id AS VARCHAR) AS valor FROM t
UNION ALL SELECT id, time, device_name, 'time', time_text FROM t
UNION ALL SELECT id, time, device_name, 'device_name', device_name FROM t
UNION ALL SELECT id, time, device_name, 'Address', Address FROM t
UNION ALL SELECT id, time, device_name, 'Location', Location FROM t
UNION ALL SELECT id, time, device_name, 'distance', distance FROM t
UNION ALL SELECT id, time, device_name, 'status', status FROM t
UNION ALL SELECT id, time, device_name, 'created_at', created_text FROM t
