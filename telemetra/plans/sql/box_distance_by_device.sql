-- numeric(x) below: x trimmed of white space, read as a plain decimal with optional sign,
-- fraction and exponent; anything else (NaN, infinity, hex, commas, suffixes) is null.
-- Type-5 quartiles: position h = n*p + 0.5 clamped to [1, n], linear between neighbours.
WITH v AS (SELECT device_name AS g, CASE WHEN regexp_full_match(regexp_replace(distance, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(distance, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(distance, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM em310_soterrados),
r AS (SELECT g, v, row_number() OVER (PARTITION BY g ORDER BY v) AS i, count(*) OVER (PARTITION BY g) AS n
      FROM v WHERE v IS NOT NULL AND g IS NOT NULL),
h AS (SELECT g, n, p, least(greatest(n * p + 0.5, 1), n) AS h
      FROM (SELECT DISTINCT g, n FROM r) CROSS JOIN (VALUES (0.25), (0.5), (0.75)) t(p)),
q AS (SELECT h.g, h.p,
             max(CASE WHEN r.i = floor(h.h) THEN r.v END)
             + (h.h - floor(h.h)) * (max(CASE WHEN r.i = ceil(h.h) THEN r.v END) - max(CASE WHEN r.i = floor(h.h) THEN r.v END)) AS q
      FROM h JOIN r ON r.g = h.g GROUP BY h.g, h.p, h.h),
s AS (SELECT g, max(CASE WHEN p = 0.25 THEN q END) AS q1, max(CASE WHEN p = 0.5 THEN q END) AS median,
             max(CASE WHEN p = 0.75 THEN q END) AS q3 FROM q GROUP BY g),
w AS (SELECT s.g, s.q1, s.median, s.q3,
             min(r.v) FILTER (WHERE r.v >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
             max(r.v) FILTER (WHERE r.v <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
             count(*) AS readings
      FROM s JOIN r ON r.g = s.g GROUP BY s.g, s.q1, s.median, s.q3)
SELECT w.g AS device_name, readings, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM r WHERE r.g = w.g AND (r.v < w.lower_whisker OR r.v > w.upper_whisker)) AS outliers
FROM w
