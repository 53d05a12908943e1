WITH $records, $humidity_lines
SELECT sensor_id, event_time, location_id, sensor_type_name, p1, x AS humidity,
    exp(y - slope * (x - 50)) AS corrected_p1
FROM observed
LEFT JOIN lines USING (sensor_type_name)
