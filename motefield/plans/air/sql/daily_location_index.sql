WITH $records, $range_labels,
means AS (
    SELECT location_id, event_date, avg(p1) FILTER (p1 >= 0) AS mean_p1, avg(p2) FILTER (p2 >= 0) AS mean_p2,
        count(DISTINCT hour_start) AS hours_covered
    FROM records
    WHERE p1 >= 0 OR p2 >= 0
    GROUP BY ALL
),
$indexed_means
SELECT location_id, event_date, mean_p1, mean_p2, aqi,
    CASE WHEN p1_aqi = p2_aqi THEN 'both' WHEN p2_aqi = aqi THEN 'P2' ELSE 'P1' END AS driver,
    range_label, hours_covered
FROM indexed_means
JOIN range_labels USING (aqi)
