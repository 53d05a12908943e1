WITH $feed_rows, $readings, $measures
SELECT id, polled_at, measure_no, value_type, value_text, aqi FROM measures
