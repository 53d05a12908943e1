WITH $good_polls, $polled_rows
SELECT poll_id, element_no::INT AS element_no, id AS reading_id, "timestamp" AS timestamp_text,
    sensor.id AS sensor_id, sensor.pin AS sensor_pin, sensor.sensor_type.id AS sensor_type_id,
    sensor.sensor_type.manufacturer AS sensor_type_manufacturer, sensor.sensor_type.name AS sensor_type_name,
    location.country AS country, location.latitude AS latitude, location.longitude AS longitude,
    location.altitude AS altitude, location.id AS location_id, len(sensordatavalues)::INT AS measure_count
FROM feed
