merged AS (
    SELECT sensor_text AS sensor_id, event_time, polled_at,
        CASE WHEN bool_or(value_type = 'P2') THEN max(aqi) END AS aqi,
        count(*) + count(*) FILTER (value_type = 'P2') AS measure_count
    FROM measures
    WHERE event_time IS NOT NULL
    GROUP BY sensor_text, event_time, polled_at
    HAVING bool_and(coalesce(value_type, '') <> '' AND number IS NOT NULL)
)
