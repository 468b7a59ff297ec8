-- numeric(x) below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
SELECT coalesce(avg(CASE WHEN regexp_full_match(regexp_replace(distance, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(distance, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(distance, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 0) AS mean_distance,
       coalesce(max(CASE WHEN regexp_full_match(regexp_replace(distance, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(distance, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(distance, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 0) AS max_distance,
       count(*) AS readings
FROM em310_soterrados
