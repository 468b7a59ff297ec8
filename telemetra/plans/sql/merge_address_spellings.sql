-- White space is what Unicode defines as such.
WITH a AS (SELECT Address FROM em310_soterrados UNION ALL SELECT Address FROM em500_co2 UNION ALL SELECT Address FROM ws302_sonido UNION ALL SELECT Address FROM otros),
t AS (SELECT Address, count(*) AS readings,
             trim(regexp_replace(nfc_normalize(Address), '[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS tidy
      FROM a WHERE Address IS NOT NULL GROUP BY Address),
f AS (SELECT lower(tidy) AS k, tidy, sum(readings) AS n FROM t WHERE tidy <> '' GROUP BY ALL),
p AS (SELECT k, arg_min(tidy, (-n, tidy)) AS place, CAST(sum(n) AS BIGINT) AS place_readings FROM f GROUP BY k)
SELECT Address, place, readings, place_readings FROM t JOIN p ON lower(t.tidy) = p.k
