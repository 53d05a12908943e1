WITH $requests,
sessions AS (SELECT run_id, user_id, min(ts) AS began, max(ts) AS ended FROM requests GROUP BY ALL),
crowds AS (
    SELECT *,
        (SELECT count(*) FROM sessions o WHERE o.run_id = s.run_id AND s.began BETWEEN o.began AND o.ended) AS active
    FROM sessions s
)
SELECT run_id, count(*) AS users, max(active) AS peak_users, first(began ORDER BY active DESC, began) AS peak_at,
    avg(epoch(ended - began)) AS mean_session_s
FROM crowds
GROUP BY run_id
