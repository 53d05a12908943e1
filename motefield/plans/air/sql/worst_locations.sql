WITH $records
SELECT country, event_date,
    (row_number() OVER (PARTITION BY country, event_date ORDER BY round(avg(p1), 6) DESC, location_id))::INT AS place,
    location_id, avg(p1) AS mean_p1, count(*) AS records
FROM records
WHERE p1 >= 0 AND location_id <> 'None'
GROUP BY country, event_date, location_id
HAVING count(*) >= 12
QUALIFY place <= 10
