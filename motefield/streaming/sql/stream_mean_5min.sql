WITH $feed_rows, $readings, $measures,
counted AS (
    SELECT row_no
    FROM readings
    WHERE event_time BETWEEN polled_at - INTERVAL 15 MINUTE AND polled_at
    QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY polled_at) = 1
)
SELECT sensor.id AS sensor_id, value_type, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    count(*) AS value_count, avg(number) AS mean_value
FROM measures
SEMI JOIN counted USING (row_no)
WHERE value_type <> '' AND number IS NOT NULL
GROUP BY ALL
