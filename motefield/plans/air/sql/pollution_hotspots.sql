WITH RECURSIVE $records, $placed_dust,
polluted AS (
    SELECT event_date, location_id, avg(p1) AS mean_p1,
        last(lat ORDER BY event_time, sensor_id) AS lat, last(lon ORDER BY event_time, sensor_id) AS lon
    FROM placed
    WHERE location_id <> 'None'
    GROUP BY event_date, location_id
    HAVING round(mean_p1, 6) >= 24
),
links AS MATERIALIZED (
    SELECT a.event_date, a.location_id AS member, b.location_id AS linked
    FROM polluted a
    JOIN polluted b ON a.event_date = b.event_date AND b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05
    WHERE $km_from_a_to_b <= 5
),
reached AS (
    SELECT event_date, location_id, location_id AS member FROM polluted
    UNION
    SELECT event_date, location_id, linked FROM reached JOIN links USING (event_date, member)
)
SELECT event_date, location_id, mean_p1, min(member) AS hotspot_id, count(*) AS hotspot_size
FROM polluted
JOIN reached USING (event_date, location_id)
GROUP BY ALL
