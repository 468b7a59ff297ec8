-- v below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
WITH long AS (
  SELECT 'em310_soterrados' AS tabla, device_name AS source, time, 'distance' AS measure, distance AS x FROM em310_soterrados
  UNION ALL SELECT 'em500_co2', device_name, time, unnest(['co2', 'temperature', 'humidity', 'pressure']), unnest([co2, temperature, humidity, pressure]) FROM em500_co2
  UNION ALL SELECT 'ws302_sonido', Address, time, unnest(['LAeq', 'LAI', 'LAImax']), unnest([LAeq, LAI, LAImax]) FROM ws302_sonido),
k AS (SELECT *, coalesce(x = '' OR lower(x) = 'null', true) AS missing, CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM long)
SELECT tabla, source, measure, count(*) AS rows, count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE NOT missing AND v IS NULL) AS unreadable, count(v) AS good,
       1 - count(v) / count(*) AS bad_share, max(time) FILTER (WHERE v IS NOT NULL) AS last_good_time
FROM k GROUP BY tabla, source, measure
