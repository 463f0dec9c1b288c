WITH happenings AS (
    SELECT 'listed' AS event, match_id, listed_at AS happened, started_at AS started FROM match_listings
    UNION ALL SELECT 'requested', match_id, fetched_at, NULL FROM match_fetches
    UNION ALL SELECT 'stored', match_id, uploaded_at, game_datetime FROM match_files
)
SELECT timezone('UTC', happened)::DATE AS event_date, split_part(match_id, '_', 1) AS region_code, event,
       count(*) AS events, count(DISTINCT match_id) AS match_count,
       avg(floor(epoch(happened)) - floor(epoch(started))) / 3600 AS avg_delay_hours
FROM happenings GROUP BY ALL
