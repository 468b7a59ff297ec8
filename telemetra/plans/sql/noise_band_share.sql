-- numeric(x) below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
WITH v AS (SELECT CASE WHEN regexp_full_match(regexp_replace(LAeq, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(LAeq, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(LAeq, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM ws302_sonido),
b AS (SELECT CASE WHEN v < 55 THEN 'Bajo' WHEN v < 70 THEN 'Moderado' WHEN v < 85 THEN 'Alto' ELSE 'Muy Alto' END AS band FROM v WHERE v IS NOT NULL)
SELECT band, count(*) AS readings, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY band
