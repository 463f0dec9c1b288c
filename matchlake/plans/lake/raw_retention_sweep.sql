WITH files AS (
    SELECT match_id, timezone('UTC', uploaded_at)::DATE AS upload_date,
           max(epoch_us(uploaded_at)) OVER () - epoch_us(uploaded_at) >= 720 * 3600000000 AS expired
    FROM match_files
)
SELECT upload_date, count(*) FILTER (expired) AS files_expired, count(*) FILTER (NOT expired) AS files_kept,
       count(DISTINCT match_id) FILTER (match_id NOT IN (SELECT match_id FROM files WHERE NOT expired)) AS matches_lost
FROM files GROUP BY upload_date
