WITH $feed_rows, $readings, $measures, $merged_by_cycle, $records
FROM merged m
WHERE NOT EXISTS (FROM records r WHERE r.sensor_id = m.sensor_id AND r.event_time >= m.event_time)
    AND NOT EXISTS (
        FROM merged e WHERE e.sensor_id = m.sensor_id AND e.polled_at < m.polled_at AND e.event_time >= m.event_time
    )
