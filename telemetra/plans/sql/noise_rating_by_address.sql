-- v below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
WITH noise AS (SELECT Address, time, v FROM (SELECT Address, time, CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM (SELECT Address, time, LAeq AS x FROM ws302_sonido))
          WHERE time IS NOT NULL AND Address <> '' AND v BETWEEN 0 AND 200),
l AS (SELECT Address, pow(10, v / 10) AS e, hour(time - INTERVAL 4 HOUR) AS h FROM noise),
p AS (SELECT Address, count(*) AS readings, 10 * log10(avg(e) FILTER (WHERE h >= 7 AND h < 19)) AS lday,
             10 * log10(avg(e) FILTER (WHERE h >= 19 AND h < 23)) AS levening,
             10 * log10(avg(e) FILTER (WHERE h = 23 OR h < 7)) AS lnight FROM l GROUP BY Address)
SELECT *, 10 * log10((12 * pow(10, lday / 10) + 4 * pow(10, (levening + 5) / 10) + 8 * pow(10, (lnight + 10) / 10)) / 24) AS lden FROM p
