WITH $records, $indexed_records, $range_labels
SELECT sensor_id, event_time, p1_aqi, p2_aqi, aqi, range_label FROM indexed LEFT JOIN range_labels USING (aqi)
