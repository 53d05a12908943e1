WITH $records,
damp AS (
    SELECT location_id, event_time, max(sensor_id) AS sensor_id, arg_max(humidity, sensor_id) AS humidity
    FROM records
    WHERE humidity IS NOT NULL AND location_id <> 'None'
    GROUP BY location_id, event_time
),
matched AS (
    SELECT r.sensor_id, r.event_time, r.location_id, r.p1,
        CASE WHEN d.event_time >= r.event_time - INTERVAL 2 HOUR THEN d END AS found
    FROM (FROM records WHERE p1 IS NOT NULL) r
    ASOF LEFT JOIN damp d ON r.location_id = d.location_id AND r.event_time >= d.event_time
)
SELECT * EXCLUDE (found), found.humidity AS humidity, found.sensor_id AS humidity_sensor_id,
    found.event_time AS humidity_time
FROM matched
