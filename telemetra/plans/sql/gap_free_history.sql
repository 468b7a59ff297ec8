-- v below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
WITH long AS (
  SELECT 'em310_soterrados' AS tabla, device_name AS source, time, 'distance' AS measure, distance AS x FROM em310_soterrados
  UNION ALL SELECT 'em500_co2', device_name, time, unnest(['co2', 'temperature', 'humidity', 'pressure']), unnest([co2, temperature, humidity, pressure]) FROM em500_co2
  UNION ALL SELECT 'ws302_sonido', Address, time, unnest(['LAeq', 'LAI', 'LAImax']), unnest([LAeq, LAI, LAImax]) FROM ws302_sonido),
h AS (SELECT tabla, source, measure, date_trunc('hour', time) AS hour, avg(v) AS value, count(v) AS readings
      FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM long) WHERE time IS NOT NULL AND source <> '' AND v IS NOT NULL GROUP BY ALL),
g AS (SELECT *, lead(value) OVER w AS next_value, date_diff('hour', hour, lead(hour) OVER w) AS apart FROM h
      WINDOW w AS (PARTITION BY tabla, source, measure ORDER BY hour))
SELECT tabla, source, measure, hour, value, readings FROM h
UNION ALL
SELECT tabla, source, measure, hour + to_hours(i), value + (next_value - value) * i / apart, 0
FROM (SELECT *, unnest(range(1, apart)) AS i FROM g WHERE apart BETWEEN 2 AND 6)
