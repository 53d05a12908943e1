WITH $good_polls, $polled_rows, $readings, $measures, $records
SELECT sensor_text AS sensor_id, epoch_ms(event_time) AS time_ms,
    first(coalesce(location.id::VARCHAR, 'None') ORDER BY id, poll_id, element_no) AS location_id,
    CASE WHEN bool_or(value_type = 'P2') THEN max(aqi) END AS aqi,
    count(*) + count(*) FILTER (value_type = 'P2') AS measure_count
FROM measures m
WHERE event_time IS NOT NULL
    AND NOT EXISTS (FROM records r WHERE r.sensor_id = m.sensor_text AND r.event_time >= m.event_time)
GROUP BY sensor_text, event_time
HAVING bool_and(coalesce(value_type, '') <> '' AND number IS NOT NULL)
