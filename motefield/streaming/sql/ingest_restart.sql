WITH $good_polls, $polled_rows, $readings, $measures, $merged_by_cycle
SELECT sensor_id, count(*) AS records, count(DISTINCT event_time) AS distinct_times,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM merged m
WHERE NOT EXISTS (
    FROM merged e WHERE e.sensor_id = m.sensor_id AND e.polled_at < m.polled_at AND e.event_time >= m.event_time
)
GROUP BY sensor_id
