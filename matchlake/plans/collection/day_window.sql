WITH windows AS (
    SELECT match_id, floor(epoch_us(started_at) / 86400e6)::BIGINT * 86400 AS start_time
    FROM match_listings WHERE started_at IS NOT NULL
)
SELECT epoch_ms(start_time * 1000)::DATE + 1 AS run_date, start_time, start_time + 86399 AS end_time,
       count(*) AS listings, count(DISTINCT match_id) AS match_count
FROM windows GROUP BY start_time
