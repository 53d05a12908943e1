WITH $records,
gaps AS (
    SELECT sensor_id, event_time AS silent_from, location_id,
        lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS back_at
    FROM records
    WHERE sensor_id <> 'None'
)
FROM (
    SELECT sensor_id, silent_from, back_at,
        epoch(coalesce(back_at, (SELECT max(event_time) FROM records)) - silent_from) AS silent_s, location_id
    FROM gaps
)
WHERE silent_s > 10800
