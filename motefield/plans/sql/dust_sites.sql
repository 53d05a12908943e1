sites AS (
    SELECT location_id, avg(p1) AS mean_p1,
        last(lat ORDER BY event_time, sensor_id) AS lat, last(lon ORDER BY event_time, sensor_id) AS lon
    FROM placed
    WHERE location_id <> 'None'
    GROUP BY location_id
)
