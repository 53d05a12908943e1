WITH $feed_rows, $readings,
compared AS (
    SELECT DISTINCT id, polled_at, sensor.id AS sensor_id, event_time,
        (SELECT max(event_time) FROM readings e WHERE e.sensor_text = r.sensor_text AND e.polled_at < r.polled_at)
            AS last_ts
    FROM readings r
)
SELECT *,
    CASE
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN last_ts IS NULL OR event_time > last_ts THEN 'new'
        WHEN event_time = last_ts THEN 'repeat'
        ELSE 'late'
    END AS verdict
FROM compared
