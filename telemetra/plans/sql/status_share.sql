SELECT status, count(*) AS readings, count(*) / sum(count(*)) OVER () AS share
FROM em310_soterrados WHERE status IS NOT NULL GROUP BY status
