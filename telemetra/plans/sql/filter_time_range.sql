SELECT * FROM em500_co2 WHERE time IS NOT NULL
