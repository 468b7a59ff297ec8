SELECT 'em310_soterrados' AS tabla, count(*) AS count FROM em310_soterrados
UNION ALL SELECT 'em500_co2', count(*) FROM em500_co2
UNION ALL SELECT 'ws302_sonido', count(*) FROM ws302_sonido
