WITH $feed_rows, $readings, $measures
SELECT sensor.id AS sensor_id, value_type, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    count(*) AS value_count, avg(number) AS mean_value
FROM measures
WHERE is_first_sighting AND event_time IS NOT NULL AND value_type <> '' AND number IS NOT NULL
GROUP BY ALL
