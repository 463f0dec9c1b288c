WITH windows AS (
    SELECT split_part(match_id, '_', 1) AS region_code, http_status,
           to_timestamp((floor(epoch_us(fetched_at) / 300e6) - unnest([0, 1])) * 300) AS window_start
    FROM match_fetches
)
SELECT window_start, region_code, count(*) AS fetches, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed, 100 * failed / fetches AS failed_pct
FROM windows GROUP BY window_start, region_code
