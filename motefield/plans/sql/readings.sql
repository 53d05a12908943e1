readings AS MATERIALIZED (
    SELECT *,
        row_number() OVER () AS row_no,
        row_number() OVER (PARTITION BY id ORDER BY polled_at) = 1 AS is_first_sighting,
        coalesce(sensor.id::VARCHAR, 'None') AS sensor_text,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast("timestamp" AS TIMESTAMP) END AS event_time
    FROM feed
)
