WITH $records,
centred AS (
    SELECT sensor_id, event_date, event_time, p1, median(p1) OVER (PARTITION BY sensor_id, event_date) AS median_p1
    FROM records
    WHERE p1 IS NOT NULL AND sensor_id <> 'None'
    QUALIFY count(*) OVER (PARTITION BY sensor_id, event_date) >= 8
),
spread AS (SELECT *, median(abs(p1 - median_p1)) OVER (PARTITION BY sensor_id, event_date) AS mad FROM centred)
SELECT sensor_id, event_time, p1, median_p1, mad, abs(p1 - median_p1) / greatest(mad, 1) AS score
FROM spread
WHERE round(score, 6) > 6
