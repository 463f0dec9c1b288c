WITH listed AS (
    SELECT match_id, timezone('UTC', min(started_at))::DATE AS game_date FROM match_listings GROUP BY match_id
), stored AS (
    SELECT match_id, timezone('UTC', min(uploaded_at))::DATE AS stored_on FROM match_files GROUP BY match_id
), states AS (
    SELECT game_date,
           CASE WHEN stored_on - game_date >= 2 THEN 'late'
                WHEN stored_on IS NOT NULL THEN 'on_time'
                WHEN match_id IN (SELECT match_id FROM match_fetches WHERE http_status = 200) THEN 'fetched_only'
                WHEN match_id IN (SELECT match_id FROM match_fetches) THEN 'failed'
                ELSE 'never_requested' END AS state
    FROM listed LEFT JOIN stored USING (match_id) WHERE game_date IS NOT NULL
)
SELECT game_date, count(*) AS listed,
       count(*) FILTER (state = 'on_time') AS on_time,
       count(*) FILTER (state = 'late') AS late,
       count(*) FILTER (state = 'fetched_only') AS fetched_only,
       count(*) FILTER (state = 'failed') AS failed,
       count(*) FILTER (state = 'never_requested') AS never_requested
FROM states GROUP BY game_date
