WITH $records, $placed_dust, $dust_sites,
near_rows AS (SELECT *, round(lat * 32)::INT + unnest(range(-3, 4)) AS grid_row FROM sites),
near_points AS (
    SELECT location_id, grid_row, (round(lon * 32)::INT + unnest(range(-20, 21)) + 17280) % 11520 - 5760 AS grid_col
    FROM near_rows
    WHERE abs(grid_row) <= 2720
),
distances AS (
    SELECT grid_row, grid_col, mean_p1, $km_from_a_to_b AS km
    FROM sites a
    JOIN (SELECT *, grid_row / 32 AS lat, grid_col / 32 AS lon FROM near_points) b USING (location_id)
)
SELECT grid_row::INT AS grid_row, grid_col::INT AS grid_col, count(*) AS locations,
    sum(mean_p1 / greatest(km, 0.1) ^ 2) / sum(1 / greatest(km, 0.1) ^ 2) AS estimate
FROM distances
WHERE km <= 5
GROUP BY ALL
