WITH $records, $indexed_records, $record_values
SELECT 'location_id' AS variable, location_id AS choice, count(*) AS records, max(event_time) AS last_time
FROM records
GROUP BY location_id
UNION ALL
SELECT 'measure', measure, count(*), max(event_time) FROM record_values GROUP BY measure
