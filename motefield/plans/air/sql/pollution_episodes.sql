WITH $records,
polluted AS (
    SELECT location_id, hour_start, avg(p1) AS level,
        hour_start - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY hour_start)) AS island
    FROM records
    WHERE p1 >= 0 AND location_id <> 'None'
    GROUP BY location_id, hour_start
    HAVING round(level, 6) >= 36
)
SELECT location_id, min(hour_start) AS start_time, max(hour_start) + INTERVAL 1 HOUR AS end_time,
    count(*) AS hour_count, max(level) AS peak_p1, avg(level) AS mean_p1
FROM polluted
GROUP BY location_id, island
HAVING hour_count >= 3
