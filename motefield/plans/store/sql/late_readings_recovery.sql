WITH $feed_rows, $readings, $measures, $merged_by_cycle, $records,
judged AS (
    SELECT *, greatest(
        (SELECT max(event_time) FROM records r WHERE r.sensor_id = m.sensor_id),
        (SELECT max(event_time) FROM merged e WHERE e.sensor_id = m.sensor_id AND e.polled_at < m.polled_at)
    ) AS blocked_by
    FROM merged m
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY polled_at) = 1
)
SELECT sensor_id, event_time, polled_at, blocked_by, if(blocked_by > polled_at, 'clock_ahead', 'late') AS cause, aqi
FROM judged
ANTI JOIN records USING (sensor_id, event_time)
WHERE event_time <= blocked_by
