-- numeric(x) below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
SELECT id, series, time, value FROM (SELECT id, device_name AS series, time, CASE WHEN regexp_full_match(regexp_replace(co2, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(co2, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(co2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM em500_co2) WHERE value IS NOT NULL
