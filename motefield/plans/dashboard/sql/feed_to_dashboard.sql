WITH $feed_rows, $readings, $measures,
kept AS (
    SELECT sensor_text, event_time, first(coalesce(location.id::VARCHAR, 'None') ORDER BY id, polled_at) AS location_id,
        CASE WHEN bool_or(value_type = 'P2') THEN max(aqi) END AS worst
    FROM measures
    WHERE event_time IS NOT NULL
    GROUP BY sensor_text, event_time
    HAVING bool_and(coalesce(value_type, '') <> '' AND number IS NOT NULL)
),
points AS (
    SELECT measure, location_id, sensor_text AS sensor_id, event_time, value
    FROM (
        SELECT value_type AS measure, location_id, sensor_text, event_time, number AS value
        FROM measures JOIN kept USING (sensor_text, event_time)
        WHERE value_type <> 'aqi'
        UNION
        SELECT 'aqi', location_id, sensor_text, event_time, worst FROM kept WHERE worst IS NOT NULL
    ), (SELECT max(polled_at) AS latest FROM feed)
    WHERE event_time BETWEEN latest - INTERVAL 24 HOUR AND latest
),
selected AS (
    FROM points
    WHERE location_id = (SELECT location_id FROM kept GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1)
)
SELECT 'evolution' AS panel, * FROM selected
UNION ALL
SELECT 'data', * FROM points WHERE sensor_id NOT IN ('1', 'None')
UNION ALL
SELECT 'map', * FROM points WHERE measure = 'aqi'
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY event_time DESC, sensor_id DESC) = 1
UNION ALL
SELECT 'max_aqi', measure, location_id, NULL, NULL, max(value) FROM selected WHERE measure = 'aqi' GROUP BY ALL
UNION ALL
SELECT 'mean_aqi', measure, location_id, NULL, NULL, avg(value) FROM selected WHERE measure = 'aqi' GROUP BY ALL
