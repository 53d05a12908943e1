range_labels AS (
    SELECT aqi::INT AS aqi,
        CASE WHEN aqi <= 3 THEN 'Low' WHEN aqi <= 6 THEN 'Medium' WHEN aqi <= 9 THEN 'High' ELSE 'Very High' END
            AS range_label
    FROM range(1, 11) AS indexes(aqi)
)
