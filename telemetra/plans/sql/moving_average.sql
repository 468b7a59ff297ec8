-- numeric(x) below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
WITH v AS (SELECT id, time, CASE WHEN regexp_full_match(regexp_replace(co2, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(co2, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(co2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM em500_co2),
k AS (SELECT * FROM v WHERE time IS NOT NULL AND value IS NOT NULL)
SELECT id, time, value,
       CASE WHEN count(*) OVER w = 10 THEN avg(value) OVER w END AS moving_avg
FROM k WINDOW w AS (ORDER BY time DESC, id DESC ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
