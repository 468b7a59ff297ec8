-- v below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
-- An alarm starts at 1000 ppm and ends under 800; values between the two change nothing.
WITH air AS (SELECT device_name, time, v FROM (SELECT device_name, time, CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM (SELECT upper(device_name) AS device_name, time, co2 AS x FROM em500_co2))
          WHERE time IS NOT NULL AND device_name <> '' AND v > 0),
m AS (SELECT device_name, time, max(v) AS v FROM air GROUP BY ALL),
k AS (SELECT *, count(*) FILTER (WHERE v < 800) OVER (PARTITION BY device_name ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS part
      FROM m WHERE v >= 1000 OR v < 800)
SELECT device_name, min(time) FILTER (WHERE v >= 1000) AS raised_at, min(time) FILTER (WHERE v < 800) AS cleared_at,
       (epoch_us(min(time) FILTER (WHERE v < 800)) - epoch_us(min(time) FILTER (WHERE v >= 1000))) / 3.6e9 AS hours,
       max(v) AS peak_level, arg_min(time, (-v, time)) AS peak_time
FROM k GROUP BY device_name, part HAVING max(v) >= 1000
