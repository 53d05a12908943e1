WITH $feed_rows, $readings, $measures,
rated AS (
    SELECT row_no, max(m.aqi) AS strict_aqi,
        max(CASE
            WHEN isnan(float32) OR float32 < 0 THEN NULL
            WHEN m.value_type = 'P2' AND float32 = 100 THEN 9
            ELSE coalesce(whole.aqi, 10)
        END) AS continuous_aqi,
        max(coalesce(other.aqi, 10)) AS swapped_aqi
    FROM measures m
    LEFT JOIN aqi_bands whole ON whole.value_type = m.value_type AND floor(float32) BETWEEN whole.lo AND whole.hi
    LEFT JOIN aqi_bands other ON other.value_type <> m.value_type AND float32 BETWEEN other.lo AND other.hi
    WHERE m.aqi IS NOT NULL
    GROUP BY row_no
)
SELECT strict_aqi, continuous_aqi, swapped_aqi, count(*) AS readings
FROM readings
LEFT JOIN rated USING (row_no)
WHERE is_first_sighting
GROUP BY ALL
