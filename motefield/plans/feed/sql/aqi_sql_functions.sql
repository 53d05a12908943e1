WITH $feed_rows, $readings, $measures, $range_labels,
texts AS (
    SELECT value_text, any_value(float32) AS float32, count(*) AS uses
    FROM measures
    WHERE value_type IN ('P1', 'P2')
    GROUP BY value_text
)
SELECT value_text, uses, pm25.aqi AS pm25_aqi, pm25.range_label AS pm25_label,
    pm10.aqi AS pm10_aqi, pm10.range_label AS pm10_label
FROM texts
LEFT JOIN (FROM aqi_bands WHERE pollutant = 'PM2.5') a ON float32 BETWEEN a.lo AND a.hi
LEFT JOIN (FROM aqi_bands WHERE pollutant = 'PM10') b ON float32 BETWEEN b.lo AND b.hi
LEFT JOIN range_labels pm25 ON pm25.aqi = coalesce(a.aqi, 10) AND float32 IS NOT NULL
LEFT JOIN range_labels pm10 ON pm10.aqi = coalesce(b.aqi, 10) AND float32 IS NOT NULL
