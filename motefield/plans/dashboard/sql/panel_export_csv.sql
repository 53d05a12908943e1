WITH $records
SELECT event_time, sensor_id, location_id, country, latitude, longitude, altitude,
    sensor_pin, sensor_type_id, sensor_type_manufacturer, sensor_type_name, p1 AS value
FROM records
WHERE p1 >= 12 AND event_time >= (SELECT max(event_time) FROM records) - INTERVAL 72 HOUR
