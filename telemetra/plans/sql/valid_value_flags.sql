-- Valid: not null, not '' and not 'null' in any letter case.
SELECT id, coalesce(co2 IS NOT NULL AND co2 <> '' AND lower(co2) <> 'null', false) AS co2_valid, coalesce(temperature IS NOT NULL AND temperature <> '' AND lower(temperature) <> 'null', false) AS temperature_valid, coalesce(humidity IS NOT NULL AND humidity <> '' AND lower(humidity) <> 'null', false) AS humidity_valid, coalesce(pressure IS NOT NULL AND pressure <> '' AND lower(pressure) <> 'null', false) AS pressure_valid,
       coalesce(co2 IS NOT NULL AND co2 <> '' AND lower(co2) <> 'null', false) OR coalesce(temperature IS NOT NULL AND temperature <> '' AND lower(temperature) <> 'null', false) OR coalesce(humidity IS NOT NULL AND humidity <> '' AND lower(humidity) <> 'null', false) OR coalesce(pressure IS NOT NULL AND pressure <> '' AND lower(pressure) <> 'null', false) AS any_valid
FROM em500_co2
