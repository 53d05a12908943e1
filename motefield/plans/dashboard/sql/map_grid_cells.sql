WITH $records, $placed_dust
SELECT event_date, zoom, floor(lat / cell_deg)::INT AS cell_row, floor(lon / cell_deg)::INT AS cell_col,
    count(*) AS records, count(DISTINCT location_id) AS locations, avg(p1) AS mean_p1, max(p1) AS max_p1
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([8, 1, 0.125]::DOUBLE[]) AS cell_deg FROM placed)
GROUP BY ALL
