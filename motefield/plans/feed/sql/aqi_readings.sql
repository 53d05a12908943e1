WITH $feed_rows, $readings, $measures,
merged AS (
    SELECT sensor.id AS sensor_id, "timestamp" AS timestamp_text,
        first(sensor ORDER BY id, polled_at) AS device, first(location ORDER BY id, polled_at) AS place,
        max(aqi) AS aqi, count(*) AS measure_count,
        string_agg(concat(value_type, '=', value_text), ';' ORDER BY concat(value_type, '=', value_text)) AS listing
    FROM measures
    GROUP BY sensor.id, "timestamp"
)
SELECT sensor_id, timestamp_text, device.pin AS sensor_pin, device.sensor_type.id AS sensor_type_id,
    device.sensor_type.manufacturer AS sensor_type_manufacturer, device.sensor_type.name AS sensor_type_name,
    place.country AS country, place.latitude AS latitude, place.longitude AS longitude, place.altitude AS altitude,
    place.id AS location_id, aqi, measure_count, listing AS measures
FROM merged
