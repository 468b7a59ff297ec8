-- numeric(x) below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
-- All 24 hours, one column per weekday (Monday first), null where no reading.
WITH m AS (
  SELECT isodow(timezone('UTC', time)) - 1 AS weekday, hour(timezone('UTC', time)) AS hour, avg(v) AS mean_value
  FROM (SELECT time, CASE WHEN regexp_full_match(regexp_replace(LAeq, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(LAeq, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(LAeq, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM ws302_sonido) k
  WHERE time IS NOT NULL AND v IS NOT NULL
  GROUP BY 1, 2
)
SELECT h.hour,
  max(CASE WHEN weekday = 0 THEN mean_value END) AS "Lunes",
  max(CASE WHEN weekday = 1 THEN mean_value END) AS "Martes",
  max(CASE WHEN weekday = 2 THEN mean_value END) AS "Miércoles",
  max(CASE WHEN weekday = 3 THEN mean_value END) AS "Jueves",
  max(CASE WHEN weekday = 4 THEN mean_value END) AS "Viernes",
  max(CASE WHEN weekday = 5 THEN mean_value END) AS "Sábado",
  max(CASE WHEN weekday = 6 THEN mean_value END) AS "Domingo"
FROM range(24) h(hour) LEFT JOIN m ON m.hour = h.hour
GROUP BY h.hour
ORDER BY h.hour
