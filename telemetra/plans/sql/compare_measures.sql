-- numeric(x) below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
WITH v AS (SELECT id, time, CASE WHEN regexp_full_match(regexp_replace(LAeq, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(LAeq, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(LAeq, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS LAeq, CASE WHEN regexp_full_match(regexp_replace(LAI, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(LAI, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(LAI, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS LAI, CASE WHEN regexp_full_match(regexp_replace(LAImax, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(LAImax, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(LAImax, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS LAImax FROM ws302_sonido)
SELECT id, time, 'LAeq' AS variable, LAeq AS value FROM v WHERE LAeq IS NOT NULL
UNION ALL SELECT id, time, 'LAI', LAI FROM v WHERE LAeq IS NOT NULL
UNION ALL SELECT id, time, 'LAImax', LAImax FROM v WHERE LAeq IS NOT NULL
