record_values AS (
    UNPIVOT (
        SELECT location_id, event_time, hour_start, p1, p2, temperature, humidity, pressure, aqi::DOUBLE AS aqi
        FROM indexed
    ) ON p1, p2, temperature, humidity, pressure, aqi INTO NAME measure VALUE value
)
