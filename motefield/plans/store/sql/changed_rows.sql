WITH $feed_rows, $readings, $records,
last_seen AS (SELECT sensor_id AS sensor_text, max(event_time) AS last_ts FROM records GROUP BY sensor_id)
SELECT id, polled_at, sensor_text AS sensor_id, event_time, last_ts
FROM readings
LEFT JOIN last_seen USING (sensor_text)
WHERE event_time IS NOT NULL AND (last_ts IS NULL OR event_time > last_ts)
