SELECT device_name, upper(device_name) AS upper_name, coalesce(starts_with(upper(device_name), 'EMS-'), false) AS is_air FROM em500_export
