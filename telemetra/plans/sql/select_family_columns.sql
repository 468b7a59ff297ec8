SELECT time, tenant_name, address, location, laeq, lai, lai_max, status FROM ws302_export
