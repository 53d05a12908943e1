WITH $records, $indexed_records,
tiered AS (
    SELECT sensor_id, location_id, event_date, p1, p2, temperature, humidity, pressure, aqi::DOUBLE AS aqi,
        event_date > max(event_date) OVER () - 3 OR event_time = max(event_time) OVER (PARTITION BY sensor_id) AS stays
    FROM indexed
)
SELECT if(stays, 'raw', 'summary') AS tier, sensor_id, location_id, event_date, measure,
    count(*) AS points, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (UNPIVOT tiered ON p1, p2, temperature, humidity, pressure, aqi INTO NAME measure VALUE value)
GROUP BY ALL
