-- v below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
WITH long AS (
  SELECT 'em310_soterrados' AS tabla, device_name AS source, time, 'distance' AS measure, distance AS x FROM em310_soterrados
  UNION ALL SELECT 'em500_co2', device_name, time, unnest(['co2', 'temperature', 'humidity', 'pressure']), unnest([co2, temperature, humidity, pressure]) FROM em500_co2
  UNION ALL SELECT 'ws302_sonido', Address, time, unnest(['LAeq', 'LAI', 'LAImax']), unnest([LAeq, LAI, LAImax]) FROM ws302_sonido),
d AS (SELECT upper(source) AS device_name, measure, date_trunc('hour', time) AS hour, median(v) AS v
      FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM long WHERE tabla = 'em500_co2')
      WHERE time IS NOT NULL AND source <> '' AND v IS NOT NULL GROUP BY ALL),
m AS (SELECT measure, hour, median(v) AS middle FROM d GROUP BY ALL HAVING count(*) >= 3)
SELECT device_name, measure, CAST(hour AS DATE) AS date, count(*) AS hours, round(median(v - middle), 6) AS "offset"
FROM d JOIN m USING (measure, hour) GROUP BY ALL
