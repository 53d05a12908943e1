WITH $records, $placed_dust, $dust_sites,
near AS (
    SELECT a.location_id, b.mean_p1 AS level, $km_from_a_to_b AS km
    FROM sites a
    JOIN sites b ON b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05
    WHERE a.location_id <> b.location_id AND km <= 5
)
SELECT location_id, mean_p1, count(km) AS neighbours, median(level) AS neighbour_median, min(km) AS nearest_km
FROM sites
LEFT JOIN near USING (location_id)
GROUP BY ALL
