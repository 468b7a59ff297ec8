SELECT status, count(*) AS readings, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT * FROM em310_soterrados ORDER BY time DESC NULLS LAST, id DESC LIMIT 10000) WHERE status IS NOT NULL GROUP BY status
