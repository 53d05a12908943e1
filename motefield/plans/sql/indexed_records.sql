indexed AS (
    SELECT r.*,
        CASE WHEN p1 IS NOT NULL THEN coalesce(a.aqi, 10) END AS p1_aqi,
        CASE WHEN p2 IS NOT NULL THEN coalesce(b.aqi, 10) END AS p2_aqi,
        CASE WHEN p2 IS NOT NULL THEN greatest(p1_aqi, p2_aqi) END AS aqi
    FROM records r
    LEFT JOIN (FROM aqi_bands WHERE value_type = 'P1') a ON p1::FLOAT BETWEEN a.lo AND a.hi
    LEFT JOIN (FROM aqi_bands WHERE value_type = 'P2') b ON p2::FLOAT BETWEEN b.lo AND b.hi
)
