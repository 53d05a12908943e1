WITH $records, $indexed_records
SELECT location_id, range_hours, count(*) AS points, max(aqi) AS max_aqi, avg(aqi) AS mean_aqi
FROM (SELECT *, unnest([6, 24, 168]) AS range_hours FROM indexed WHERE aqi IS NOT NULL)
WHERE event_time >= (SELECT max(event_time) FROM records) - to_hours(range_hours)
GROUP BY ALL
