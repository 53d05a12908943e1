WITH $feed_rows, $readings, $measures,
typed AS (
    SELECT row_no, measure_no AS place, 0 AS extra, value_type AS name, coalesce(value_text, 'None') AS value_text,
        'DOUBLE' AS data_type
    FROM measures
    UNION ALL
    SELECT row_no, measure_no, 1, 'aqi', worst::VARCHAR, 'BIGINT'
    FROM (SELECT *, max(aqi) OVER (PARTITION BY row_no) AS worst FROM measures)
    WHERE value_type = 'P2' AND worst IS NOT NULL
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY place, extra))::INT AS measure_no,
    sensor_text AS sensor_id,
    coalesce(location.id::VARCHAR, 'None') AS location_id,
    coalesce(location.country, 'None') AS country,
    coalesce(location.latitude, 'None') AS latitude,
    coalesce(location.longitude, 'None') AS longitude,
    CASE WHEN location.altitude = '' THEN '0' ELSE coalesce(location.altitude, 'None') END AS altitude,
    coalesce(sensor.pin, 'None') AS sensor_pin,
    coalesce(sensor.sensor_type.id::VARCHAR, 'None') AS sensor_type_id,
    coalesce(sensor.sensor_type.manufacturer, 'None') AS sensor_type_manufacturer,
    coalesce(sensor.sensor_type.name, 'None') AS sensor_type_name,
    epoch_ms(event_time) AS time_ms, 'air_quality' AS measure_name, name, value_text, data_type
FROM readings
JOIN typed USING (row_no)
WHERE is_first_sighting AND event_time IS NOT NULL
