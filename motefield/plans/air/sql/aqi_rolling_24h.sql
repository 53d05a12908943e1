WITH $records,
means AS (
    SELECT sensor_id, event_time, count(p1) OVER past AS p1_count, count(p2) OVER past AS p2_count,
        avg(p1) OVER past AS mean_p1, avg(p2) OVER past AS mean_p2
    FROM records
    WHERE p1 IS NOT NULL OR p2 IS NOT NULL
    WINDOW past AS (PARTITION BY sensor_id ORDER BY event_time RANGE INTERVAL 24 HOUR PRECEDING)
)
SELECT m.*, greatest(
    CASE WHEN p1_count > 0 THEN coalesce(a.aqi, 10) END, CASE WHEN p2_count > 0 THEN coalesce(b.aqi, 10) END
) AS aqi
FROM means m
LEFT JOIN (FROM aqi_bands WHERE value_type = 'P1') a ON round(mean_p1, 6) BETWEEN a.lo AND a.hi
LEFT JOIN (FROM aqi_bands WHERE value_type = 'P2') b ON round(mean_p2, 6) BETWEEN b.lo AND b.hi
