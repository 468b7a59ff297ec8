-- v below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
-- A series goes on while levels reach 70 dB and follow each other within an hour.
WITH noise AS (SELECT Address, time, v FROM (SELECT Address, time, CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM (SELECT Address, time, LAeq AS x FROM ws302_sonido))
          WHERE time IS NOT NULL AND Address <> '' AND v BETWEEN 0 AND 200),
m AS (SELECT Address, time, max(v) AS v FROM noise GROUP BY ALL),
s AS (SELECT *, lag(v) OVER w >= 70 AND time - lag(time) OVER w <= INTERVAL 1 HOUR AS goes_on FROM m WINDOW w AS (PARTITION BY Address ORDER BY time)),
n AS (SELECT *, count(*) FILTER (WHERE v >= 70 AND goes_on IS NOT TRUE) OVER (PARTITION BY Address ORDER BY time) AS episode FROM s)
SELECT Address, min(time) AS start_time, max(time) AS end_time, count(*) AS readings, avg(v) AS mean_level, max(v) AS peak_level,
       arg_min(time, (-v, time)) AS peak_time
FROM n WHERE v >= 70 GROUP BY Address, episode
