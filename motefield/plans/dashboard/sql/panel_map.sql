WITH $records, $indexed_records, $range_labels
SELECT location_id, sensor_id, event_time, country,
    CASE WHEN abs(try_cast(latitude AS DOUBLE)) <= 90 THEN try_cast(latitude AS DOUBLE) END AS latitude,
    CASE WHEN abs(try_cast(longitude AS DOUBLE)) <= 180 THEN try_cast(longitude AS DOUBLE) END AS longitude,
    aqi, range_label
FROM indexed
JOIN range_labels USING (aqi)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY event_time DESC, sensor_id DESC) = 1
