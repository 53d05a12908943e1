WITH $feed_rows, $readings,
states AS (
    SELECT sensor.id AS sensor_id, c.polled_at, max(event_time) AS last_ts,
        last_ts < c.polled_at - INTERVAL 290 SECOND AS silent
    FROM (SELECT DISTINCT polled_at FROM readings) c
    JOIN readings r ON r.polled_at <= c.polled_at
    WHERE sensor.id IS NOT NULL AND event_time <= r.polled_at
    GROUP BY sensor.id, c.polled_at
)
SELECT sensor_id, polled_at, CASE WHEN silent THEN 'silent' ELSE 'back' END AS notice, last_ts
FROM states
QUALIFY silent <> lag(silent, 1, false) OVER (PARTITION BY sensor_id ORDER BY polled_at)
