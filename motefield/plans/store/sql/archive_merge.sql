WITH $archive, $records,
versions AS (
    SELECT *, (
        location_id, country, latitude, longitude, altitude, sensor_pin, sensor_type_id, sensor_type_manufacturer,
        sensor_type_name, p1, p2, temperature, humidity, pressure
    ) AS content
    FROM (FROM archive UNION ALL BY NAME FROM records)
),
held AS (
    SELECT *, first(row_id) OVER same_key AS holder, first(content) OVER same_key AS existing
    FROM versions
    WINDOW same_key AS (PARTITION BY sensor_id, event_time ORDER BY row_id NULLS FIRST)
)
SELECT row_id, sensor_id, event_time,
    CASE
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN holder = row_id THEN 'inserted'
        WHEN content IS NOT DISTINCT FROM existing THEN 'duplicate'
        ELSE 'conflict'
    END AS outcome,
    CASE WHEN outcome IN ('duplicate', 'conflict') THEN holder END AS holder_row_id
FROM held
WHERE row_id IS NOT NULL
