indexed_means AS (
    SELECT m.*,
        CASE WHEN mean_p1 IS NOT NULL THEN coalesce(a.aqi, 10) END AS p1_aqi,
        CASE WHEN mean_p2 IS NOT NULL THEN coalesce(b.aqi, 10) END AS p2_aqi,
        greatest(p1_aqi, p2_aqi) AS aqi
    FROM means m
    LEFT JOIN (FROM aqi_bands WHERE value_type = 'P1') a ON floor(round(mean_p1, 6)) BETWEEN a.lo AND a.hi
    LEFT JOIN (FROM aqi_bands WHERE value_type = 'P2') b ON floor(round(mean_p2, 6)) BETWEEN b.lo AND b.hi
)
