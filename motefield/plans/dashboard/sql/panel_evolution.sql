WITH $records, $indexed_records, $record_values
SELECT location_id, measure, hour_start AS bin_start, count(*) AS points,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM record_values
GROUP BY ALL
