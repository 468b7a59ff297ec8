-- numeric(x) below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
SELECT id, time, v AS value FROM (SELECT id, time, CASE WHEN regexp_full_match(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM em500_co2) WHERE v IS NOT NULL
