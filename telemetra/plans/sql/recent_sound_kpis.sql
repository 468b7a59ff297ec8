-- numeric(x) below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
WITH v AS (SELECT CASE WHEN regexp_full_match(regexp_replace(LAeq, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(LAeq, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(LAeq, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM (SELECT * FROM ws302_sonido ORDER BY time DESC NULLS LAST, id DESC LIMIT 10000))
SELECT avg(v) AS mean_laeq, max(v) AS max_laeq, min(v) AS min_laeq, count(v) AS readings FROM v
