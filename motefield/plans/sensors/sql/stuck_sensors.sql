WITH $records,
islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY sensor_id, p1, p2 ORDER BY event_time) AS island
    FROM records
    WHERE p1 IS NOT NULL AND sensor_id <> 'None'
)
SELECT sensor_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS records, p1, p2
FROM islands
GROUP BY sensor_id, p1, p2, island
HAVING count(*) >= 6 AND last_time >= first_time + INTERVAL 3 HOUR
