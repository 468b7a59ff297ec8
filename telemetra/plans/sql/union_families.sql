SELECT tipo_sensor, id, time, device_name, tenant_name, Address, Location, distance, status, co2, co2_status, co2_message, temperature, temperature_status, temperature_message, humidity, humidity_status, humidity_message, pressure, pressure_status, pressure_message, LAeq, LAI, LAImax, data_json, created_at FROM (
    SELECT 'em310_soterrados' AS tipo_sensor, * FROM em310_soterrados
    UNION ALL BY NAME SELECT 'em500_co2' AS tipo_sensor, * FROM em500_co2
    UNION ALL BY NAME SELECT 'ws302_sonido' AS tipo_sensor, * FROM ws302_sonido
    UNION ALL BY NAME SELECT 'otros' AS tipo_sensor, * FROM otros
)
