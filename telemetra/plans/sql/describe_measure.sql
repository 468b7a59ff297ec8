-- numeric(x) below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
-- Type-7 quantiles (position (n - 1)p + 1), as quantile_cont computes them.
WITH v AS (SELECT CASE WHEN regexp_full_match(regexp_replace(LAeq, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(LAeq, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(LAeq, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM ws302_sonido)
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM v
