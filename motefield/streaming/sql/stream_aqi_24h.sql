WITH $records,
means AS (
    SELECT location_id, window_end, count(*) AS records,
        avg(p1) FILTER (p1 >= 0) AS mean_p1, avg(p2) FILTER (p2 >= 0) AS mean_p2
    FROM (SELECT *, hour_start + to_hours(unnest(range(1, 25))) AS window_end FROM records WHERE p1 >= 0 OR p2 >= 0)
    GROUP BY ALL
),
$indexed_means
SELECT * EXCLUDE (p1_aqi, p2_aqi) FROM indexed_means
