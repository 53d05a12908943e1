WITH $records, $indexed_records,
selected AS (SELECT location_id FROM records GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1),
shown AS (
    SELECT location_id, sensor_id, event_time, aqi::DOUBLE AS value
    FROM indexed
    WHERE aqi IS NOT NULL AND event_time >= (SELECT max(event_time) FROM records) - INTERVAL 24 HOUR
),
here AS (FROM shown SEMI JOIN selected USING (location_id))
SELECT 'evolution' AS panel, * FROM here
UNION ALL
SELECT 'data', * FROM shown
UNION ALL
(
    SELECT 'map', * FROM shown
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY event_time DESC, sensor_id DESC) = 1
)
UNION ALL
SELECT 'max_aqi', (FROM selected), NULL, NULL, max(value) FROM here
UNION ALL
SELECT 'mean_aqi', (FROM selected), NULL, NULL, avg(value) FROM here
