-- Both rollups in one table.
SELECT 30 AS width_minutes, * FROM {{sensor_data_semi_hourly}}
UNION ALL BY NAME
SELECT 60 AS width_minutes, * FROM {{sensor_data_hourly}}
