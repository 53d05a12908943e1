WITH $records
SELECT ['country_day', 'country', 'day', 'all'][grouping(country, event_date) + 1] AS level, country, event_date,
    count(*) AS records, count(DISTINCT sensor_id) AS sensors, count(DISTINCT location_id) AS locations,
    avg(p1) AS mean_p1, avg((p1 >= 54)::INT) AS high_share
FROM (SELECT * REPLACE (upper(trim(country, ' ')) AS country) FROM records WHERE p1 >= 0)
GROUP BY CUBE (country, event_date)
HAVING count(*) > 0
