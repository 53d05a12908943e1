WITH $feed_rows, $readings, $measures, $range_labels,
counted AS (
    SELECT location.id AS location_id, id, sensor.id AS sensor_id, event_time, polled_at, max(aqi) AS aqi
    FROM measures
    WHERE location.id IS NOT NULL AND event_time <= polled_at
    GROUP BY ALL
    HAVING bool_or(value_type = 'P2')
)
SELECT * EXCLUDE (polled_at)
FROM counted
JOIN range_labels USING (aqi)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY event_time DESC, id DESC, polled_at DESC) = 1
