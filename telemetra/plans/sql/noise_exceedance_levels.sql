-- v below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
WITH noise AS (SELECT Address, time, v FROM (SELECT Address, time, CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM (SELECT Address, time, LAeq AS x FROM ws302_sonido))
          WHERE time IS NOT NULL AND Address <> '' AND v BETWEEN 0 AND 200)
SELECT Address, count(*) AS readings, quantile_cont(v, 0.9) AS l10, quantile_cont(v, 0.5) AS l50, quantile_cont(v, 0.1) AS l90,
       quantile_cont(v, 0.9) - quantile_cont(v, 0.1) AS climate
FROM noise GROUP BY Address
