-- The records that ingest hands to a sink. Which batch each travels in is left open.
WITH $good_polls, $polled_rows, $readings, $measures, $merged_by_cycle, $records,
accepted AS (
    SELECT sensor_id AS sensor_text, event_time, polled_at, aqi AS worst
    FROM merged m
    WHERE NOT EXISTS (FROM records r WHERE r.sensor_id = m.sensor_id AND r.event_time >= m.event_time)
        AND NOT EXISTS (
            FROM merged e WHERE e.sensor_id = m.sensor_id AND e.polled_at < m.polled_at AND e.event_time >= m.event_time
        )
),
shaped AS (
    SELECT sensor_text, event_time, polled_at,
        first(location ORDER BY id, poll_id, element_no) AS place,
        first(sensor ORDER BY id, poll_id, element_no) AS device,
        list(value_type || '=' || value_text || ':DOUBLE') AS sent,
        list('aqi=' || worst || ':BIGINT') FILTER (value_type = 'P2') AS indexes
    FROM measures JOIN accepted USING (sensor_text, event_time, polled_at)
    GROUP BY sensor_text, event_time, polled_at
)
SELECT sensor_text AS sensor_id, epoch_ms(event_time) AS time_ms, polled_at,
    coalesce(place.id::VARCHAR, 'None') AS location_id,
    coalesce(place.country, 'None') AS country,
    coalesce(place.latitude, 'None') AS latitude,
    coalesce(place.longitude, 'None') AS longitude,
    CASE WHEN place.altitude = '' THEN '0' ELSE coalesce(place.altitude, 'None') END AS altitude,
    coalesce(device.pin, 'None') AS sensor_pin,
    coalesce(device.sensor_type.id::VARCHAR, 'None') AS sensor_type_id,
    coalesce(device.sensor_type.manufacturer, 'None') AS sensor_type_manufacturer,
    coalesce(device.sensor_type.name, 'None') AS sensor_type_name,
    'air_quality' AS measure_name, array_to_string(list_sort(list_concat(sent, indexes)), ';') AS measures
FROM shaped
