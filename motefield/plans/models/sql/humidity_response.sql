WITH $records, $humidity_lines
SELECT sensor_type_name, count(*) AS observations, intercept, slope, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse
FROM observed
LEFT JOIN lines USING (sensor_type_name)
GROUP BY sensor_type_name, intercept, slope
