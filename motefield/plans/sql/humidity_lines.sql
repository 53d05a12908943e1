damp AS (
    SELECT location_id, hour_start, avg(humidity) AS x
    FROM records
    WHERE humidity BETWEEN 0 AND 100 AND location_id <> 'None'
    GROUP BY ALL
),
observed AS (SELECT *, ln(p1) AS y FROM records JOIN damp USING (location_id, hour_start) WHERE p1 > 0 AND p1 <= 500),
lines AS (
    SELECT sensor_type_name, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM observed
    GROUP BY sensor_type_name
    HAVING count(*) >= 30 AND count(DISTINCT round(x, 6)) > 1
)
