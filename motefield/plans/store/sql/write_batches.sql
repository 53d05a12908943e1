WITH $records,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY event_time, sensor_id) AS place FROM records
)
SELECT location_id, (place - 1) // 98 + 1 AS batch_no, count(*)::INT AS records, min(event_time) AS first_time,
    arg_min(sensor_id, place) AS first_sensor_id, max(event_time) AS last_time
FROM numbered
GROUP BY ALL
